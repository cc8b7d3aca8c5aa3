"""Amounts in words, built from column expressions (no Python per row).

The whole part is spelled in three-digit groups with the scale words
thousand to quadrillion, which covers every ``decimal(18,2)``; tens are hyphenated (twenty-eight) and no
'and' appears inside the words.  Two print styles are offered:

* check style: upper case, cents as ``AND nn/100``;
* receipt style: each word capitalized (hyphen parts too), cents as
  ``& nn/100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names of 0..19 and of the tens 20..90, in counting order.
SMALL_NUMBERS = [
    "Zero", "One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight", "Nine", "Ten",
    "Eleven", "Twelve", "Thirteen", "Fourteen", "Fifteen", "Sixteen", "Seventeen", "Eighteen", "Nineteen",
]
TENS = ["Twenty", "Thirty", "Forty", "Fifty", "Sixty", "Seventy", "Eighty", "Ninety"]
# Scale words for successive three-digit groups above the units group.
SCALES = ["Thousand", "Million", "Billion", "Trillion", "Quadrillion"]


def _word(words: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), index.cast("int") + F.lit(1))


def _group_words(group: Column) -> Column:
    """Words for 1..999; NULL for 0 so that ``concat_ws`` skips the group."""
    hundreds = F.floor(group / 100)
    rest = group % 100
    hundred_part = F.when(hundreds > 0, F.concat(_word(SMALL_NUMBERS, hundreds), F.lit(" Hundred")))
    tens_part = F.when(
        rest >= 20,
        F.concat(
            _word(TENS, F.floor(rest / 10) - 2),
            F.when(rest % 10 > 0, F.concat(F.lit("-"), _word(SMALL_NUMBERS, rest % 10))).otherwise(F.lit("")),
        ),
    ).when(rest > 0, _word(SMALL_NUMBERS, rest))
    return F.when(group > 0, F.concat_ws(" ", hundred_part, tens_part))


def whole_words(amount: Column) -> Column:
    """Title-case words of the whole units of ``abs(amount)``; 'Zero' for 0.

    The three-digit groups are spelled by one lambda over an array of groups,
    which keeps the generated expression small however many rows it runs on.
    """
    units = F.floor(F.abs(amount)).cast("decimal(38,0)")
    groups = []
    for power in range(len(SCALES), 0, -1):
        unit = F.lit(10 ** (3 * power)).cast("decimal(38,0)")
        above = F.lit(10 ** (3 * power + 3)).cast("decimal(38,0)")
        # Exact division: the numerator is a multiple of ``unit``.
        top = units if power == len(SCALES) else units % above
        groups.append(((top - units % unit) / unit).cast("int"))
    groups.append((units % 1000).cast("int"))
    scale_words = F.array(*[F.lit(" " + w) for w in reversed(SCALES)], F.lit(""))
    spelled = F.array_join(
        F.transform(
            F.array(*groups),
            lambda g, i: F.when(g > 0, F.concat(_group_words(g), F.element_at(scale_words, i + 1))),
        ),
        " ",
    )
    return F.when(units == 0, F.lit("Zero")).otherwise(spelled)


def cents(amount: Column) -> Column:
    """Cents of ``abs(amount)`` as an int 0..99."""
    a = F.abs(amount)
    return ((a - F.floor(a)) * 100).cast("int")


def cents_fraction(amount: Column) -> Column:
    """'nn/100', NULL when the cents are zero."""
    c = cents(amount)
    return F.when(c != 0, F.concat(F.lpad(c.cast("string"), 2, "0"), F.lit("/100")))


def check_words(amount: Column, with_cents: bool = True, words: Column | None = None) -> Column:
    """Check style: 'SIX MILLION ... SEVENTY-ONE AND 96/100'.

    ``words`` may pass an already computed ``whole_words(amount)``.
    """
    words = F.upper(whole_words(amount) if words is None else words)
    words = F.when(amount < 0, F.concat(F.lit("MINUS "), words)).otherwise(words)
    if not with_cents:
        return words
    return F.concat_ws(" AND ", words, cents_fraction(amount))


def check_cents(amount: Column) -> Column:
    """'AND nn/100', NULL when the cents are zero."""
    return F.concat(F.lit("AND "), cents_fraction(amount))


def receipt_words(amount: Column, words: Column | None = None) -> Column:
    """Receipt style: 'Five Thousand Six Hundred Eighty-Five & 90/100'."""
    words = whole_words(amount) if words is None else words
    words = F.when(amount < 0, F.concat(F.lit("Minus "), words)).otherwise(words)
    return F.concat_ws(" & ", words, cents_fraction(amount))
