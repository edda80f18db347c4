"""SQL expressions for parsing strings into dates and amounts, shared by the queries in this package."""

from unspent.schemas import LedgerSpec

IS_NUMBER = "regexp_full_match({}, '[+-]?[0-9]+([.][0-9]+)?')"


def date_sql(column: str) -> str:
    """Build SQL that parses `column` as a yyyy-MM-dd date, yielding NULL if it is invalid."""
    is_iso = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({column} AS DATE) END"


def amount_sql(column: str) -> str:
    """Build SQL that parses and rounds `column` to DECIMAL(10,2), yielding NULL if it is non-numeric or overflows."""
    rounded = f"try_cast({column} AS DECIMAL(38,2))"
    return f"CASE WHEN {IS_NUMBER.format(column)} THEN try_cast({rounded} AS DECIMAL(10,2)) END"


def typed_sql(spec: LedgerSpec) -> str:
    """Build a SELECT list that casts a ledger's raw string columns to their declared types, keeping their names."""
    cast_exprs = {spec.date: date_sql(spec.date), spec.amount: amount_sql(spec.amount)}
    return ", ".join(f"{cast_exprs.get(name, name)} AS {name}" for name in spec.columns)
