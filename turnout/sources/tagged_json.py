"""Parse JSON values without losing their type or numeric precision.

Spark's parser converts numbers via a double, and a single type mismatch can invalidate a whole object. To avoid
this, scalars are encoded as tagged strings before parsing: a string gets a leading ``#``, and a number is quoted
verbatim with a trailing ``#``. The functions here take and return SQL expressions for working with tagged values.
"""

STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
JSON_NUMBER = r"-?+(?>0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?!\s*+:)"
NUMERIC_TEXT_PATTERN = (
    r"\A[+-]?+(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
)


def tag(text: str) -> str:
    """Tag the scalars and field names in JSON text. Invalid JSON stays invalid: a malformed string truncates it."""
    return f"""regexp_replace({text}, r'"({STRING_BODY})"|({JSON_NUMBER})|"(?s:.*+)', '"$2#$1"')"""


def as_string(value: str) -> str:
    """Extract the content of a tagged string, or null for any other value."""
    return f"IF(startswith({value}, '#'), substr({value}, 2), NULL)"


def as_text(value: str) -> str:
    """Extract the content of a tagged string, or the untagged JSON text of any other value."""
    return f"""CASE WHEN startswith({value}, '#') THEN substr({value}, 2)
        WHEN endswith({value}, '#') THEN btrim({value}, '#')
        ELSE regexp_replace({value}, r'(")#({STRING_BODY}")|"([^"#]++)#"', '$1$2$3') END"""


def as_boolean(value: str) -> str:
    """Extract a JSON boolean, or null for any other value."""
    return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"


def json_type(value: str) -> str:
    return f"""CASE coalesce(left({value}, 1), 'n')
        WHEN '#' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def text_to_double(text: str) -> str:
    """Parse untagged text as a finite double, or null if it is not one."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE r'{NUMERIC_TEXT_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"


def text_to_integer(text: str, sql_type: str) -> str:
    """Parse untagged text as an integer, or null. The fractional part must be zero after applying the exponent."""
    integer_part, fraction, exponent = (
        f"regexp_extract({text}, r'{NUMERIC_TEXT_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    significant_digits = (
        f"length(trim(TRAILING '0' FROM concat({integer_part}, {fraction})))"
    )
    return f"""CASE WHEN {text} RLIKE r'\\A-?[0-9]++\\z' THEN try_cast({text} AS {sql_type})
        WHEN NOT {text} RLIKE r'{NUMERIC_TEXT_PATTERN}' THEN NULL
        WHEN {significant_digits} = 0 THEN 0
        WHEN {significant_digits} <= length({integer_part}) + coalesce(try_cast({exponent} AS DOUBLE), 0)
        THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS {sql_type}) END"""
