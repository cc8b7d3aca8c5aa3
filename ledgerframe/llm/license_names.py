"""Statements that name a license, such as "Licensed under the MIT License".

A statement is a name with words before or after it that make it one.  Names
are matched word by word, and so are their versions: a version that isn't known
is never taken for another one, and the license is then told without a version.
"""

from __future__ import annotations

import re
from itertools import product

FREE = "as published by the free software foundation"

# License -> (its names, its versions).
VERSIONED = {
    "GPL": (["gnu general public license", "general public license", "gnu public license", "gnu gpl", "gpl"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["gnu lesser general public license", "gnu library general public license", "lesser general public license",
              "library general public license", "gnu lesser public license", "gnu lgpl", "lgpl"], ["2.0", "2.1", "3.0"]),
    "AGPL": (["gnu affero general public license", "affero general public license", "gnu agpl", "agpl"], ["1.0", "3.0"]),
    "GFDL": (["gnu free documentation license", "free documentation license", "gnu fdl", "gfdl"], ["1.1", "1.2", "1.3"]),
    "Apache": (["apache software license", "apache license", "apache"], ["1.0", "1.1", "2.0"]),
    "MPL": (["mozilla public license", "mpl"], ["1.0", "1.1", "2.0"]),
    "EPL": (["eclipse public license", "epl"], ["1.0", "2.0"]),
    "CDDL": (["common development and distribution license", "cddl"], ["1.0", "1.1"]),
    "EUPL": (["european union public license", "european union public licence", "eupl"], ["1.0", "1.1", "1.2"]),
    "Artistic": (["artistic license", "perl artistic license", "artistic"], ["1.0", "2.0"]),
    "OFL": (["sil open font license", "open font license", "sil ofl", "ofl"], ["1.0", "1.1"]),
    "BSL": (["boost software license", "bsl"], ["1.0"]),
    "CC0": (["creative commons zero", "creative commons cc0", "cc0", "cc zero"], ["1.0"]),
    "ODbL": (["open database license", "odbl"], ["1.0"]),
}
_PARTS = {"by": ["attribution"], "sa": ["sharealike", "share alike"], "nc": ["noncommercial", "non commercial"],
          "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"]}
for _kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
    _long = [" ".join(p) for p in product(*(_PARTS[k] for k in _kind.split()))]
    VERSIONED["CC-" + _kind.upper().replace(" ", "-")] = (
        [f"cc {_kind}", f"creative commons {_kind}", f"creative commons cc {_kind}", *(f"creative commons {p}" for p in _long)],
        ["1.0", "2.0", "2.5", "3.0", "4.0"],
    )

UNVERSIONED = {
    "MIT": ["mit", "mit x11", "expat"],
    "ISC": ["isc"],
    "0BSD": ["0bsd", "zero clause bsd", "bsd zero clause"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "two clause bsd", "simplified bsd", "freebsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "BSD-4-Clause": ["bsd 4 clause", "4 clause bsd", "four clause bsd", "original bsd"],
    "BSD": ["bsd", "bsd style"],
    "Zlib": ["zlib", "zlib libpng"],
    "Unlicense": ["unlicense"],
    "WTFPL": ["wtfpl", "do what the fuck you want to public license"],
}

# What stands right before a name, or before the words in ``BETWEEN``.
LEADS = {"under", "license", "licence", "licensed", "licenced", "identifier", "governed by", "covered by", "subject to", "org licenses"}
BETWEEN = {"the", "a", "an", "terms", "conditions", "of", "and", "or", "either", "both", "with"}
MOST_BETWEEN = 8
LICENSED = {"licensed", "licenced"}


def _names() -> tuple[dict[tuple[str, ...], str], set[tuple[str, ...]]]:
    """The license of each name, and the names that end with the first part of a version."""
    names: dict[str, str] = {}
    majors: set[str] = set()
    for license, wordings in UNVERSIONED.items():
        for name in wordings:
            names |= {name: license, f"{name} license": license}
    for license, (wordings, versions) in VERSIONED.items():
        for name in wordings:
            forms = [name] if name.endswith(("license", "licence")) else [name, f"{name} license", f"{name} international license"]
            names |= dict.fromkeys(forms, license)
            for version in versions:
                own = f"{license}-{version}"
                major, minor = version.split(".")
                numbers = [f"{major} {minor}"] + [major] * (minor == "0")
                for number in numbers:
                    marks = ("", "v", "v ", "version ", "public license version ", f"{FREE} version ", f"{FREE} either version ")
                    ending = [f"{form} {mark}{number}" for form, mark in product(forms, marks)]
                    if not name.endswith(("license", "licence")):
                        ending += [f"{name}{number}", f"{name}v{number}"]
                    names |= dict.fromkeys(ending, own)
                    if number == major:
                        majors.update(ending)
                    names |= {f"{mark}{number} of the {form}": own for mark in ("v", "version ") for form in forms}
                    if license.startswith("CC"):
                        names |= {f"{name} {number} {place}": own for place in ("international", "unported", "generic", "universal")}
    for license, (_, versions) in VERSIONED.items():
        if license.startswith("CC-"):
            kind = license[3:].lower().replace("-", " ")
            names |= {f"creativecommons org licenses {' '.join([kind, *v.split('.')])}": f"{license}-{v}" for v in versions}
    names["creativecommons org publicdomain zero 1 0"] = "CC0-1.0"
    names["apache org licenses license 2 0"] = "Apache-2.0"
    british = {n.replace("license", "licence"): own for n, own in names.items()}
    majors |= {n.replace("license", "licence") for n in majors}
    return {tuple(n.split()): own for n, own in (british | names).items()}, {tuple(n.split()) for n in majors}


NAMES, MAJORS = _names()
FIRST_WORDS = {name[0] for name in NAMES}
LONGEST = max(map(len, NAMES))

# A name may begin with its version, as in "version 2.1 of the"; these are the most words such a beginning has.
VERSION_FIRST = re.compile(r"v|version|v\d")
MOST_BEFORE = 5
# The shortest wordings with which all other names begin, versions aside.
WORDINGS = [
    " ".join(name) for name in NAMES
    if not VERSION_FIRST.fullmatch(name[0]) and not any(name[:n] in NAMES for n in range(1, len(name)))
]


def _name_at(words: list[str], at: int) -> tuple[str, int] | None:
    """License and end of the longest name that begins at ``at``."""
    for end in range(min(len(words), at + LONGEST), at, -1):
        name = tuple(words[at:end])
        if name in NAMES:
            # "2.5" is not version 2.
            if name in MAJORS and end < len(words) and len(words[end]) == 1 and words[end].isdigit():
                continue
            return NAMES[name], end
    return None


def statements(words: list[str], places: list[int]):
    """(license, first word, end) of the statements whose names begin at one of the ascending ``places``."""
    last_end = 0
    for at in places:
        if at < last_end or words[at] not in FIRST_WORDS or not (found := _name_at(words, at)):
            continue
        license, end = found
        before = at
        while before > max(last_end, at - MOST_BETWEEN) and words[before - 1] in BETWEEN:
            before -= 1
        stated = (
            words[at] in ("creativecommons", "apache") and words[at + 1:at + 2] == ["org"]
            or last_end and before == last_end
            or before and (words[before - 1] in LEADS or " ".join(words[max(0, before - 2):before]) in LEADS)
            or words[end:end + 1] and words[end] in LICENSED
        )
        if stated:
            yield license, at, end
            last_end = end
