"""Declared schemas of the ERP extract tables.

Every report reads its inputs with these schemas, so a column that changes
type or disappears upstream fails the read instead of silently turning into
NULLs.  Money is decimal(18,2), unit costs and prices decimal(20,8),
quantities decimal(15,3), exchange rates decimal(18,9); event times carry no
time zone.
"""

from __future__ import annotations

TABLE_SCHEMAS: dict[str, str] = {
    "gl_accounts": (
        "account_id bigint, company string, cost_center string, party_code string, budget_account string, "
        "budget_cost_center string, account_no string, model string, project string, future string, "
        "account_name string, account_type string, is_enabled boolean"
    ),
    "parties": (
        "party_id bigint, party_kind string, party_no string, name string, party_class string, business_style "
        "string, tax_no string, created_ts timestamp_ntz, sites "
        "array<struct<site_id:bigint,use_code:string,status:string,address1:string,address2:string,address3:string,city:string,tax_no:string>>"
    ),
    "gl_journal_lines": (
        "journal_id bigint, line_num bigint, voucher_no string, je_source string, je_category string, "
        "journal_name string, status string, currency string, conversion_rate decimal(18,9), period_name "
        "string, effective_date date, posted_date date, created_ts timestamp_ntz, created_by string, "
        "account_id bigint, entered_dr decimal(18,2), entered_cr decimal(18,2), accounted_dr decimal(18,2), "
        "accounted_cr decimal(18,2), description string, party_id bigint, employee_no string, vat_code "
        "string, wht_code string, reference_no string"
    ),
    "subledger_lines": (
        "entry_id bigint, line_num bigint, application string, doc_kind string, doc_id bigint, applied_doc_id "
        "bigint, event_type string, accounting_class string, account_id bigint, accounting_date date, "
        "currency string, conversion_rate decimal(18,9), entered_dr decimal(18,2), entered_cr decimal(18,2), "
        "accounted_dr decimal(18,2), accounted_cr decimal(18,2), party_id bigint, transfer_status string, "
        "transfer_date date, journal_id bigint, journal_line_num bigint, description string"
    ),
    "ap_invoice_lines": (
        "invoice_id bigint, line_num bigint, invoice_no string, voucher_no string, doc_type string, party_id "
        "bigint, terms_days bigint, invoice_date date, gl_date date, due_date date, cancelled_date date, "
        "currency string, exchange_rate decimal(18,9), invoice_amount decimal(18,2), liability_account_id "
        "bigint, is_validated boolean, is_accounted boolean, approval_status string, created_ts "
        "timestamp_ntz, created_by string, line_type string, account_id bigint, amount decimal(18,2), qty "
        "decimal(15,3), vat_code string, wht_code string, po_line_id bigint, receipt_id bigint, "
        "third_party_id bigint, merchant_name string, merchant_tax_no string, prepayment_id bigint, "
        "description string"
    ),
    "ap_payments": (
        "payment_id bigint, voucher_no string, check_no bigint, party_id bigint, payee_name string, "
        "bank_account string, method string, check_date date, gl_date date, released_date date, void_date "
        "date, currency string, exchange_rate decimal(18,9), amount decimal(18,2), status string, or_number "
        "string, created_ts timestamp_ntz, created_by string, invoices "
        "array<struct<invoice_id:bigint,invoice_amount_paid:decimal(18,2),wht_amount:decimal(18,2),gl_date:date>>"
    ),
    "ar_lines": (
        "invoice_id bigint, line_num bigint, invoice_no string, doc_type string, trx_type string, org_code "
        "string, party_id bigint, site_id bigint, terms_days bigint, invoice_date date, gl_date date, "
        "due_date date, currency string, exchange_rate decimal(18,9), is_complete boolean, "
        "reverses_invoice_id bigint, order_no string, order_type string, order_date date, delivery_date date, "
        "wb_number string, customer_po string, wht_amount decimal(18,2), created_ts timestamp_ntz, created_by "
        "string, line_type string, adjustment_id bigint, item_id bigint, serial_no string, qty decimal(15,3), "
        "unit_price decimal(20,8), line_amount decimal(18,2), tax_amount decimal(18,2), tax_code string, "
        "account_id bigint, description string"
    ),
    "ar_receipts": (
        "receipt_id bigint, receipt_no string, voucher_no string, kind string, party_id bigint, site_id "
        "bigint, bank_account string, location string, method string, receipt_date date, gl_date date, "
        "currency string, exchange_rate decimal(18,9), amount decimal(18,2), status string, check_no string, "
        "check_bank string, payment_source string, comments string, created_ts timestamp_ntz, created_by "
        "string, applications "
        "array<struct<invoice_id:bigint,apply_date:date,amount_applied:decimal(18,2),wht_amount:decimal(18,2)>>"
    ),
    "po_lines": (
        "po_line_id bigint, po_id bigint, po_no string, line_num bigint, party_id bigint, order_date date, "
        "currency string, exchange_rate decimal(18,9), status string, item_id bigint, item_description "
        "string, uom string, qty decimal(15,3), unit_price decimal(20,8), created_ts timestamp_ntz, "
        "created_by string, receipts "
        "array<struct<receipt_id:bigint,receipt_no:string,receipt_date:date,qty:decimal(15,3),freight_amount:decimal(18,2),brokerage_amount:decimal(18,2),port_amount:decimal(18,2),trucking_amount:decimal(18,2)>>"
    ),
    "stock_txns": (
        "txn_id bigint, item_id bigint, org_code string, txn_type string, txn_ts timestamp_ntz, created_ts "
        "timestamp_ntz, subinventory string, transfer_subinventory string, qty decimal(15,3), actual_cost "
        "decimal(20,8), prior_cost decimal(20,8), new_cost decimal(20,8), serial_no string, lot_no string, "
        "lot_serials array<string>, job_no string, order_no string, po_line_id bigint, chassis_no string, "
        "engine_no string, buyoff_text string, reference string"
    ),
    "item_master": (
        "item_id bigint, org_code string, item_no string, description string, item_type string, family "
        "string, uom string, unit_cost decimal(20,8), sales_price decimal(20,8), registration_date date, "
        "color string, fuel string, engine_type string, model_year bigint, is_lot_controlled boolean, "
        "components array<struct<child_item_id:bigint,qty:decimal(15,3)>>"
    ),
    "fa_assets": (
        "asset_id bigint, book string, asset_no string, description string, asset_type string, major_category "
        "string, minor_category string, cost_center string, asset_account_id bigint, reserve_account_id "
        "bigint, expense_account_id bigint, service_date date, method string, life_months bigint, cost_amount "
        "decimal(18,2), salvage_amount decimal(18,2), retired_date date, proceeds_amount decimal(18,2), "
        "custodian string, depreciation array<struct<period_date:date,amount:decimal(18,2)>>"
    ),
}


# Key whose equal rows are exact copies of each other in each extract; reports
# de-duplicate on it, which lets Catalyst prune the other columns.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "gl_accounts": ("account_id",),
    "parties": ("party_id",),
    "gl_journal_lines": ("journal_id", "line_num"),
    "subledger_lines": ("entry_id", "line_num"),
    "ap_invoice_lines": ("invoice_id", "line_num"),
    "ap_payments": ("payment_id",),
    "ar_lines": ("invoice_id", "line_num"),
    "ar_receipts": ("receipt_id",),
    "po_lines": ("po_line_id",),
    "stock_txns": ("txn_id",),
    "item_master": ("item_id", "org_code"),
    "fa_assets": ("asset_id", "book"),
}
