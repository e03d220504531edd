"""SQL expressions for text normalisation. `trim` removes spaces only; tabs and newlines are preserved."""


def literal(value: str) -> str:
    """Quote `value` as a SQL string literal, also escaping dollar signs to prevent Spark's `${name}` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_blank(text: str) -> str:
    """Check whether text is null, empty or only spaces."""
    return f"(coalesce(trim({text}), '') = '')"


def normalize_name(text: str) -> str:
    """Trim and lowercase a name for comparison. Null becomes the empty string."""
    return f"coalesce(lower(trim({text})), '')"


def capitalized(text: str) -> str:
    """Capitalise every run of Unicode letters and digits: `MID-vale 5G` becomes `Mid-Vale 5g`.

    Spark's `initcap` only splits words on spaces, so it is used only for plain Latin text, with a temporary space
    after each hyphen. Most values are already capitalised and take an even cheaper fast path.
    """
    fallback_expr = _capitalize_words(text, r"\p{L}\p{N}")
    is_plain_latin = rf"{text} RLIKE r'^[\p{{Alnum}} À-ÖØ-Þà-öø-þ-]*+\z'"
    initcap_expr = f"replace(initcap(replace({text}, '-', '- ')), '- ', '-')"
    is_capitalized = rf"{text} RLIKE r'^(?:[A-Z0-9][\p{{Ll}}0-9]*+(?:[ -/]++|\z))*+\z'"
    return f"CASE WHEN {is_capitalized} THEN {text} WHEN {is_plain_latin} THEN {initcap_expr} ELSE {fallback_expr} END"


def title_cased(text: str) -> str:
    """Capitalise every run of letters, treating digits as word boundaries: `sku001a b` becomes `Sku001A B`."""
    return _capitalize_words(text, r"\p{L}")


def alternating_case(text: str) -> str:
    """Alternate upper and lower case by position: `harbour` becomes `HaRbOuR`."""
    pairs = f"regexp_extract_all({text}, '(?s)..?', 0)"
    return f"array_join(transform({pairs}, pair -> upper(left(pair, 1)) || lower(substr(pair, 2))), '')"


def zero_pad(number: str, width: int) -> str:
    """Left-pad a non-negative integer with zeros to `width`. Unlike `lpad`, this never truncates."""
    return f"lpad(string({number}), greatest({width}, length(string({number}))), '0')"


def concat_matching_labels(conditions: dict[str, str]) -> str:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    labels = [
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    ]
    return f"concat_ws({', '.join([literal(', '), *labels])})"


def _capitalize_words(text: str, word_characters: str) -> str:
    """Split text into words, then capitalise each. `İ` lowercases to plain `i`, as a combining dot would end the word."""
    words = (
        f"regexp_extract_all({text}, r'[{word_characters}]*+[^{word_characters}]*+', 0)"
    )
    capitalized_word = "upper(left(run, 1)) || substr(lower(replace(run, 'İ', 'I')), 2)"
    return f"array_join(transform({words}, run -> {capitalized_word}), '')"
