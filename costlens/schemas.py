"""Declared schemas and integrity rules of the stored tables.

The schemas are declared, never inferred: every reader in the library
applies them and refuses files whose columns or types differ. The rules
(keys, required columns, enumerations, text limits, references and
defaults) are kept here as data so that the validation jobs, the
warehouse build and the ingest path all enforce the same set.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(10, 2)
PCT = T.DecimalType(6, 2)

COST_CENTERS = _schema(
    ("cost_center_id", LONG),
    ("department_name", STR),
    ("annual_budget", MONEY),
    ("budget_owner", STR),
    ("cost_center_code", STR),
    ("is_active", INT),
)

VENDOR_ACCOUNTS = _schema(
    ("vendor_id", LONG),
    ("vendor_name", STR),
    ("category", STR),
    ("region", STR),
    ("status", STR),
    ("credit_score", INT),
    ("relationship_since", DATE),
    ("payment_terms_days", INT),
    ("account_manager", STR),
    ("preferred", INT),
)

CONTRACTS = _schema(
    ("contract_id", LONG),
    ("vendor_id", LONG),
    ("cost_center_id", LONG),
    ("contract_name", STR),
    ("contract_type", STR),
    ("start_date", DATE),
    ("end_date", DATE),
    ("total_value", MONEY),
    ("annual_value", MONEY),
    ("auto_renewal", INT),
    ("notice_period_days", INT),
    ("status", STR),
    ("signed_by", STR),
)

EMPLOYEES = _schema(
    ("employee_id", LONG),
    ("first_name", STR),
    ("last_name", STR),
    ("email", STR),
    ("cost_center_id", LONG),
    ("location", STR),
    ("hire_date", DATE),
    ("is_active", INT),
    ("job_title", STR),
)

SOFTWARE_LICENSES = _schema(
    ("license_id", LONG),
    ("vendor_id", LONG),
    ("cost_center_id", LONG),
    ("product_name", STR),
    ("category", STR),
    ("license_type", STR),
    ("seats_purchased", INT),
    ("seats_used", INT),
    ("unit_price_monthly", PRICE),
    ("annual_cost", MONEY),
    ("purchase_date", DATE),
    ("renewal_date", DATE),
    ("is_active", INT),
    ("contract_id", LONG),
)

HARDWARE_ASSETS = _schema(
    ("asset_id", LONG),
    ("asset_tag", STR),
    ("category", STR),
    ("make", STR),
    ("model", STR),
    ("serial_number", STR),
    ("cost_center_id", LONG),
    ("assigned_to_employee", LONG),
    ("location", STR),
    ("purchase_date", DATE),
    ("purchase_price", PRICE),
    ("current_book_value", PRICE),
    ("end_of_life_date", DATE),
    ("condition_status", STR),
    ("is_active", INT),
    ("warranty_expiry", DATE),
)

LICENSE_USAGE_LOG = _schema(
    ("log_id", LONG),
    ("license_id", LONG),
    ("snapshot_date", DATE),
    ("seats_active", INT),
    ("seats_purchased", INT),
    ("utilization_pct", PCT),
)

INVOICES = _schema(
    ("invoice_id", LONG),
    ("vendor_id", LONG),
    ("cost_center_id", LONG),
    ("contract_id", LONG),
    ("invoice_number", STR),
    ("invoice_date", DATE),
    ("due_date", DATE),
    ("paid_date", DATE),
    ("amount_net", MONEY),
    ("tax_amount", MONEY),
    ("amount_gross", MONEY),
    ("currency", STR),
    ("category", STR),
    ("is_capex", INT),
    ("status", STR),
    ("description", STR),
)

# The feed carries its delivery batch and arrival time ahead of the invoice columns.
INVOICE_FEED = T.StructType(
    [T.StructField("invoice_id", LONG, True), T.StructField("batch_id", LONG, True),
     T.StructField("received_at", TS, True)]
    + [f for f in INVOICES.fields if f.name != "invoice_id"]
)

LICENSE_ASSIGNMENTS = _schema(
    ("assignment_id", LONG),
    ("license_id", LONG),
    ("employee_id", LONG),
    ("assigned_date", DATE),
    ("released_date", DATE),
    ("last_active_date", DATE),
)

EXCHANGE_RATES = _schema(
    ("rate_id", LONG),
    ("currency", STR),
    ("rate_date", DATE),
    ("rate_to_pln", T.DecimalType(10, 4)),
)

# Stored tables in load order: parents before the tables that reference them.
STORED_TABLES: dict[str, T.StructType] = {
    "cost_centers": COST_CENTERS,
    "vendor_accounts": VENDOR_ACCOUNTS,
    "contracts": CONTRACTS,
    "employees": EMPLOYEES,
    "software_licenses": SOFTWARE_LICENSES,
    "hardware_assets": HARDWARE_ASSETS,
    "license_usage_log": LICENSE_USAGE_LOG,
    "invoices": INVOICES,
}

RAW_TABLES: dict[str, T.StructType] = {**STORED_TABLES, "invoice_feed": INVOICE_FEED}

ALL_TABLES: dict[str, T.StructType] = {
    **RAW_TABLES,
    "license_assignments": LICENSE_ASSIGNMENTS,
    "exchange_rates": EXCHANGE_RATES,
}


def key_column(table: str) -> str:
    """The primary key: the first column of every stored table."""
    return ALL_TABLES[table].fields[0].name


# Unique columns besides the primary keys. A unique column may hold many NULLs.
UNIQUE_COLUMNS: dict[str, list[str]] = {
    "cost_centers": ["cost_center_code"],
    "employees": ["email"],
    "hardware_assets": ["asset_tag", "serial_number"],
    "invoices": ["invoice_number"],
}

# Required columns besides the primary keys.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "cost_centers": ["department_name", "annual_budget"],
    "vendor_accounts": ["vendor_name"],
    "contracts": ["vendor_id", "cost_center_id"],
    "employees": [],
    "software_licenses": ["vendor_id", "cost_center_id"],
    "hardware_assets": ["cost_center_id"],
    "license_usage_log": ["license_id"],
    "invoices": ["vendor_id", "cost_center_id"],
}

# References: (child table, child column) -> (parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("contracts", "vendor_id", "vendor_accounts", "vendor_id"),
    ("contracts", "cost_center_id", "cost_centers", "cost_center_id"),
    ("employees", "cost_center_id", "cost_centers", "cost_center_id"),
    ("software_licenses", "vendor_id", "vendor_accounts", "vendor_id"),
    ("software_licenses", "cost_center_id", "cost_centers", "cost_center_id"),
    ("software_licenses", "contract_id", "contracts", "contract_id"),
    ("hardware_assets", "cost_center_id", "cost_centers", "cost_center_id"),
    ("hardware_assets", "assigned_to_employee", "employees", "employee_id"),
    ("invoices", "vendor_id", "vendor_accounts", "vendor_id"),
    ("invoices", "cost_center_id", "cost_centers", "cost_center_id"),
    ("invoices", "contract_id", "contracts", "contract_id"),
    ("license_usage_log", "license_id", "software_licenses", "license_id"),
]

# Enumerated columns and their members, compared exactly; NULL is allowed.
ENUMS: dict[tuple[str, str], list[str]] = {
    ("software_licenses", "license_type"): ["Per-Seat", "Enterprise", "Open Source", "Trial"],
    ("hardware_assets", "condition_status"): ["Excellent", "Good", "Fair", "End of Life"],
    ("invoices", "status"): ["Paid", "Pending", "Overdue", "Disputed"],
}

# Declared text limits, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "cost_centers": {"department_name": 60, "budget_owner": 100, "cost_center_code": 6},
    "vendor_accounts": {"vendor_name": 100, "category": 40, "region": 10, "status": 20,
                        "account_manager": 100},
    "contracts": {"contract_name": 200, "contract_type": 50, "status": 20, "signed_by": 100},
    "employees": {"first_name": 50, "last_name": 50, "email": 120, "location": 60,
                  "job_title": 80},
    "software_licenses": {"product_name": 100, "category": 40},
    "hardware_assets": {"asset_tag": 20, "category": 40, "make": 50, "model": 100,
                        "serial_number": 30, "location": 60},
    "invoices": {"invoice_number": 20, "currency": 3, "category": 50, "description": 200},
}

# Column defaults given to columns that an insert omits (an explicit NULL stays NULL).
DEFAULTS: dict[str, dict[str, object]] = {
    "cost_centers": {"is_active": 1},
    "vendor_accounts": {"preferred": 0},
    "contracts": {"auto_renewal": 0},
    "employees": {"is_active": 1},
    "software_licenses": {"is_active": 1},
    "hardware_assets": {"is_active": 1},
    "license_usage_log": {},
    "invoices": {"currency": "PLN", "is_capex": 0},
}

# Business date columns moved by a date shift; vendor and employee dates stay.
SHIFTED_DATES: dict[str, list[str]] = {
    "hardware_assets": ["warranty_expiry", "purchase_date", "end_of_life_date"],
    "contracts": ["start_date", "end_date"],
    "software_licenses": ["purchase_date", "renewal_date"],
    "license_usage_log": ["snapshot_date"],
    "invoices": ["invoice_date", "due_date", "paid_date"],
}
