"""Strict JSON validation, and type coercion for loosely typed order documents.

Two Spark parsers are used. VARIANT validates a body, exposes its structure and distinguishes an explicit null from
a missing key. However, it decodes strings with the JVM's default charset, which corrupts Japanese text on
executors without a UTF-8 locale, so values and key names are always read with ``from_json``.

Both parsers stop after the first value and ignore the rest. To reject trailing text, a body is parsed as the array
``[body, checksum]``: the checksum is the second element only if the body is exactly one value.

VARIANT also rejects valid JSON that exceeds its nesting, string length or number length limits. A long body that it
rejects is therefore revalidated against the JSON grammar and, if valid, its structure is read from a pruned copy.
"""

from orderbarn.functions.arrays import bind, prefix_scan
from orderbarn.functions.text import literal, literals

# Values treated as missing: as Spark serializes them (excluding null and ""), and as they may appear in a raw body.
_EMPTY_VALUES = "false,0,0.0,-0.0,[],{}"
_EMPTY_BODY = (
    r'\A\s*+(?:null|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|""|\[\s*\]|\{\s*\})\s*\z'
)
_NUMERIC_TEXT = r"\A *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
_NO_LIMIT = 2**31 - 1
# Options for all Spark JSON readers, which otherwise reject deep nesting and long strings or numbers.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxStringLen", "maxNumLen"), str(_NO_LIMIT)
)
_UNLIMITED_OPTIONS_SQL = literals(
    text for option in UNLIMITED_PARSER_OPTIONS.items() for text in option
)

# Two Unicode noncharacters. If a body contains the first, a sentinel is appended to it so that stripping is lossless.
_SENTINEL = chr(0xFDD0) + chr(0xFDEF)
_SENTINEL_COLLISION = r"(?i)\x{FDD0}|\\uFDD0"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# ``from_json`` returns the same string for "0" and 0. Strings that could be mistaken for another type, including
# escaped forms, are therefore wrapped in sentinels during parsing.
_AMBIGUOUS_STRING = rf'(?=[-0ft\[{{\\])(?=(?:true|false|-?0(?:\.0)?)"|[\[{{]|[-0.a-z]{{0,4}}\\u00)(?!{_STRING_CONTENT}"\s*+:)'
# It also reformats floats, as in 1.23456785E7, so nonzero floats become strings prefixed with two sentinels.
_FRACTION = r"(?=-?[0.]*+[1-9])-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_UNMARKED_RUN = rf'[^"\d-]*+(?:(?:"(?!{_AMBIGUOUS_STRING}){_STRING_CONTENT}"|(?!{_FRACTION})[\d-][\d.eE+-]*+)[^"\d-]*+)*+'
_NEXT_VALUE_TO_MARK = rf'\G({_UNMARKED_RUN})(?:"({_STRING_CONTENT})"|({_FRACTION}))'
_SENTINEL_REPLACEMENT = f'$1"{_SENTINEL}$2{_SENTINEL}$3"'
# Key length is the only ``from_json`` limit that cannot be raised, so a long key is read as a sentinel key's value.
_MAX_KEY_LENGTH = 50_000
_UP_TO_LONG_KEY = rf'\G((?:[^"]++|"(?!(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH // 2},}}+"\s*+:){_STRING_CONTENT}")*+)("{_STRING_CONTENT}")'
_BEFORE_KEY = f'"{_SENTINEL}key":'
_AFTER_KEY = f',"{_SENTINEL}value"'
_ALL_SENTINELS = (
    f'{_BEFORE_KEY}|{_AFTER_KEY}|"{_SENTINEL}{_SENTINEL}([^"]++)"|{_SENTINEL}'
)
# When reading an object or array as a string, ``from_json`` escapes characters above U+FFFF as surrogate pairs. The
# second pattern matches a quote or backslash that is part of neither a surrogate pair nor an escaped backslash.
_HAS_SURROGATE_ESCAPE = r"(?s)\A[\[{].*\\uD[89AB]"
_OUTSIDE_SURROGATE_PAIRS = (
    r'"|\\(?!u005C|uD[89AB]..\\uD[C-F]|(?<=\\uD[89AB]..\\)uD[C-F])'
)
# Bodies shorter than this cannot hit any VARIANT parser limit.
_MIN_PARSER_LIMIT = 1000

_TOKEN = (
    r'[ \t\n\r]*+("(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null|[\[\]{},:])"
)
_ONLY_TOKENS = rf"\A(?:{_TOKEN})++[ \t\n\r]*+\z"
# A value followed by non-nested arrays and objects; s stands for a string and v for any other value.
_FLATTENED_GRAMMAR = (
    r"\A[sv](?:\[(?:[sv](?:,[sv])*+)?+\]|\{(?:s:[sv](?:,s:[sv])*+)?+\})*+\z"
)


def _parse_strict(body: str) -> str:
    pair = f"try_parse_json(concat('[', {body}, ',', xxhash64({body}), ']'))"
    return bind(
        "pair",
        pair,
        f"IF(try_variant_get(pair, '$[1]', 'bigint') = xxhash64({body}), pair, NULL)",
    )


def _prune_json(body: str) -> str:
    """Prune deep nesting and long tokens, which structure checks do not need. Return null for an invalid body.

    Sorting the tokens by depth flattens nested arrays and objects, so a single regex can validate them all.
    """
    is_open = "token IN ('[', '{')"
    is_close = "token IN (']', '}')"
    token_type = "CASE WHEN startswith(token, '\"') THEN 's' WHEN contains('[]{},:', token) THEN token ELSE 'v' END"
    token_struct = f"named_struct('depth', depths[place] + int({is_close}), 'place', place, 'kind', {token_type})"
    placeholder = (
        "named_struct('depth', depths[place] - 1, 'place', place, 'kind', 'v')"
    )
    token_structs = f"flatten(transform(tokens, (token, place) -> IF({is_open}, array({placeholder}, {token_struct}), array({token_struct}))))"
    shallow_tokens = f"filter(tokens, (token, place) -> depths[place] - int({is_open}) < {_MIN_PARSER_LIMIT // 10})"
    pruned_tokens = f"transform({shallow_tokens}, token -> IF(length(token) < {_MIN_PARSER_LIMIT // 10}, token, '\"...\"'))"
    is_valid = f"array_join(sort_array({token_structs}).kind, '') RLIKE {literal(_FLATTENED_GRAMMAR)}"
    depths = prefix_scan(
        f"transform(tokens, token -> int({is_open}) - int({is_close}))", "{} + {}"
    )
    pruned_json = bind(
        "depths", depths, f"IF({is_valid}, array_join({pruned_tokens}, ''), NULL)"
    )
    is_balanced = f"aggregate(tokens, 0, (depth, token) -> depth + int({is_open}) - int({is_close})) = 0"
    return bind(
        "tokens",
        f"regexp_extract_all({body}, {literal(_TOKEN)}, 1)",
        f"IF({is_balanced}, {pruned_json}, NULL)",
    )


def is_json(body: str) -> str:
    """Check whether a string is exactly one strict JSON value. Never null."""
    return f"({parse_shape(body)} IS NOT NULL)"


def is_empty_body(body: str) -> str:
    """Check whether a valid body is null, false, 0, "", [] or {}."""
    return f"({body} RLIKE {literal(_EMPTY_BODY)})"


def is_usable_body(body: str) -> str:
    """Check whether a string is strict JSON with a non-empty value."""
    return f"({is_json(body)} AND NOT {is_empty_body(body)})"


def root_kind(body: str) -> str:
    """Infer the JSON type of a valid body from its first non-whitespace character."""
    return f"""CASE regexp_extract({body}, {literal(r'\S')}, 0)
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
    END"""


def parse_shape(body: str) -> str:
    """Parse a body to a VARIANT for the checks below, which take paths such as ``.props``. Null unless strict JSON."""
    may_be_valid = f"octet_length({body}) > {_MIN_PARSER_LIMIT} AND {body} RLIKE {literal(_ONLY_TOKENS)}"
    candidate_json = f"CASE WHEN is_first THEN {body} WHEN {may_be_valid} THEN {_prune_json(body)} END"
    parse_attempt = bind("given", candidate_json, _parse_strict("given"))
    return f"aggregate(array(true, false), CAST(NULL AS variant), (parsed, is_first) -> coalesce(parsed, {parse_attempt}))"


def _get_at_path(shape: str, path: str, data_type: str) -> str:
    return f"try_variant_get({shape}, '$[0]{path}', '{data_type}')"


def is_object(shape: str, path: str = "") -> str:
    return f"({_get_at_path(shape, path, 'struct<>')} IS NOT NULL)"


def path_exists(shape: str, path: str) -> str:
    """Check whether a path exists, regardless of its value. The checks are ordered to avoid copying large values."""
    is_other_value, is_null = (
        f"{_get_at_path(shape, path, data_type)} IS NOT NULL"
        for data_type in ("string", "variant")
    )
    return f"({is_object(shape, path)} OR {is_other_value} OR {is_null})"


def is_object_array(shape: str, path: str) -> str:
    """Check whether all elements of the array at a path are objects; null if there is no array."""
    return f"forall({_get_at_path(shape, path, 'array<struct<>>')}, element -> element IS NOT NULL)"


def read_fields(body: str, schema_ddl: str) -> str:
    """Parse a body into a ``fields`` struct with string leaves, for ``text``, ``first_text`` and ``first_number``.

    The accompanying ``is_plain`` flag means the body is strict JSON with no nulls, and its objects and arrays match
    ``schema_ddl``. Such a body can skip ``parse_shape``; any other must be validated before its fields are used.
    """
    escaped = f"regexp_replace({body}, {literal(_SENTINEL_COLLISION)}, '$0{_SENTINEL}')"
    may_contain_sentinel = (
        f"contains({body}, '{_SENTINEL[0]}') OR contains({body}, {literal(r'\u')})"
    )
    safe_body = f"IF({may_contain_sentinel}, {escaped}, {body})"
    with_short_keys = f"regexp_replace({escaped}, {literal(_UP_TO_LONG_KEY)}, '$1{_BEFORE_KEY}$2{_AFTER_KEY}')"
    parseable_body = (
        f"IF(octet_length({body}) < {_MAX_KEY_LENGTH}, {safe_body}, {with_short_keys})"
    )
    with_sentinels = f"regexp_replace({parseable_body}, {literal(_NEXT_VALUE_TO_MARK)}, {literal(_SENTINEL_REPLACEMENT)})"
    parsed = f"""from_json(
        concat('{{"pair":[', {with_sentinels}, ',{{"checksum":', xxhash64({body}), '}}]}}'),
        'pair array<struct<{schema_ddl}, checksum: string>>, irregular string',
        map('columnNameOfCorruptRecord', 'irregular',
            'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', {_UNLIMITED_OPTIONS_SQL}))"""
    is_plain = f"""read.irregular IS NULL AND get(read.pair, 1).checksum <=> string(xxhash64({body}))
        AND NOT contains({body}, 'null')"""
    return f"transform(array({parsed}), read -> struct(get(read.pair, 0) AS fields, {is_plain} AS is_plain))[0]"


def text(field: str) -> str:
    """Return a field as a string. Non-strings become compact JSON, with original number formats and unescaped emoji.

    To decode surrogate pairs, the rest of the JSON is escaped and the result is parsed as a JSON string.
    """
    normalized = f"replace(field, {literal(r'\\')}, {literal(r'\u005C' * 2)})"
    escaped = f"regexp_replace({normalized}, {literal(_OUTSIDE_SURROGATE_PAIRS)}, {literal(r'\\$0')})"
    decoded = _decode_json_string(f"""concat('"', {escaped}, '"')""")
    compact_json = f"IF(field RLIKE {literal(_HAS_SURROGATE_ESCAPE)}, {decoded}, field)"
    restored = f"regexp_replace({compact_json}, {literal(_ALL_SENTINELS)}, '$1')"
    is_nested = "startswith(field, '{') OR startswith(field, '[')"
    return bind(
        "field", field, f"IF({is_nested}, {restored}, {_strip_sentinels('field')})"
    )


def _strip_sentinels(scalar: str) -> str:
    return f"replace({scalar}, '{_SENTINEL}')"


def _decode_json_string(quoted: str) -> str:
    return f"from_json('[' || {quoted} || ']', 'array<string>', map({_UNLIMITED_OPTIONS_SQL}))[0]"


def first_text(*fields: str, default: str = "") -> str:
    """Return the first field that is not missing, null, false, 0 or empty, as a string. The string "0" is non-empty."""
    when_clauses = " ".join(
        f"WHEN {_is_non_empty(field)} THEN {field}" for field in fields
    )
    return text(f"CASE {when_clauses} ELSE {literal(default)} END")


def first_number(*fields: str, default: int | None = None) -> str:
    """Return the first non-empty field as a double, or NaN if it is not a number, true or a numeric string."""
    when_clauses = " ".join(
        f"WHEN {_is_non_empty(field)} THEN {_to_double(field)}" for field in fields
    )
    return f"CASE {when_clauses} ELSE {'NULL' if default is None else default} END"


def _is_non_empty(field: str) -> str:
    return f"find_in_set({field}, ',{_EMPTY_VALUES}') = 0"


def _to_double(field: str) -> str:
    # A number that overflows a double is parsed as "Infinity", including the quotes.
    special_values = """map('true', 1D, '"Infinity"', double('inf'), '"-Infinity"', double('-inf'))"""
    return f"""IF({_strip_sentinels(field)} RLIKE {literal(_NUMERIC_TEXT)}, double({_strip_sentinels(field)}),
        coalesce(try_element_at({special_values}, {field}), double('NaN')))"""


def classify_emptiness(variant: str) -> str:
    """Classify a VARIANT as 'null', 'empty' (false, 0, "", [] or {}) or 'filled'."""
    is_empty = f"""find_in_set(to_json({variant}), '"",{_EMPTY_VALUES}') > 0"""
    return f"IF({variant} IS NULL OR is_variant_null({variant}), 'null', IF({is_empty}, 'empty', 'filled'))"


def members(body: str) -> str:
    """Return the ``key`` and ``value`` (compact raw JSON) of each member of a valid body, if it is an object.

    Values are sliced from the body's tokens. This is slower than Spark's parsers, but has no limits and does not
    reformat values. Duplicate keys are all returned, in order.
    """
    depths = prefix_scan(
        "transform(tokens, token -> int(token IN ('[', '{')) - int(token IN (']', '}')))",
        "{} + {}",
    )
    colon_indices = "array_compact(transform(tokens, (token, place) -> IF(token = ':' AND depths[place] = 1, place, NULL)))"
    # A value ends before the comma and the key of the next member, or before the closing brace.
    value_indices = (
        "sequence(colon + 1, nvl(get(colons, number + 1), size(tokens) + 1) - 3)"
    )
    value = f"array_join(transform({value_indices}, place -> tokens[place]), '')"
    entries = f"transform(colons, (colon, number) -> struct({_decode_json_string('tokens[colon - 1]')} AS key, {value} AS value))"
    tokens = f"regexp_extract_all({body}, {literal(_TOKEN)}, 1)"
    return bind(
        "tokens", tokens, bind("depths", depths, bind("colons", colon_indices, entries))
    )


def extract_raw_member(body: str, key: str) -> str:
    """Return the raw JSON of a valid body's last member with this key, or null if there is none."""
    return f"try_element_at(filter({members(body)}, entry -> entry.key = {literal(key)}), -1).value"


def may_exceed_limits(body: str) -> str:
    """Check whether a body may exceed the ``from_json`` limits on key length, number length or nesting depth."""
    is_deep = f"regexp_count({body}, {literal(r'[\[{]')}) >= {_MIN_PARSER_LIMIT}"
    has_long_number = f"{body} RLIKE '[0-9.]{{{_MIN_PARSER_LIMIT // 2}}}'"
    size = f"octet_length({body})"
    return f"({size} >= {_MAX_KEY_LENGTH} OR ({size} > {_MIN_PARSER_LIMIT} AND ({is_deep} OR {has_long_number})))"
