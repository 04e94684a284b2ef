"""DuckDB SQL equivalents of the parsing and hashing functions, for computing expected job results independently."""

NULL_PLACEHOLDERS = "('', 'None', 'NULL', 'null')"


def parse_decimal(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(trim({text}) AS DOUBLE) END"


def parse_integer(text: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({text}) AS {data_type}) END"


def parse_currency(text: str) -> str:
    return parse_decimal(f"replace(replace({text}, '$', ''), ',', '')")


def nullify_placeholders(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {NULL_PLACEHOLDERS} THEN {text} END"


def hash_fraction(key: str) -> str:
    return (
        f"('0x' || substr(md5('42:' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296.0"
    )


def assign_train_test_split(key: str) -> str:
    return f"CASE WHEN {hash_fraction(key)} < 0.8 THEN 'train' ELSE 'test' END"
