"""URL filtering in pure Spark SQL, using pattern rules indexed by their least frequent literal token.

Each URL is matched only against the rules indexed under one of its tokens, so the cost scales with the number of
URLs and is largely independent of the number of rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.llm.frames import materialize, text_or_empty
from presstrace.operators.joins import LookupTable
from presstrace.schema import unique_column_name

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule token is literal if it is a whole token in every matching URL, i.e. not adjacent to a wildcard or unanchored end.
_LITERAL_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Sentinel token added to every URL. Rules with no literal token are indexed under it.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule`` and the ``verdict`` to each row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to ``?`` or ``#``. ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. ``*`` matches any text within the host or the path,
    and a trailing ``$`` anchors the end of the path. The longest rule takes precedence; ties prefer ``block``, then the
    last rule in code point order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated. Rules with a null host
    or verdict are ignored, and a null path is treated as empty. IDs are only used for salting and may be null or
    non-unique. Duplicate rows are preserved, duplicate rules are deduplicated, and either input may be empty. Existing
    columns are preserved unless an output column of the same name overwrites them.
    """
    key_col = unique_column_name(pages, "key")
    match_col = unique_column_name(pages, "winner")
    url = text_or_empty(url_col)
    host = _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host")
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path")
    keyed_pages = pages.withColumn(
        key_col, F.struct(F.xxhash64(id_col).alias("page"), host, path)
    )

    addresses = keyed_pages.select(F.col(key_col).alias("key")).withColumn(
        "address", F.concat("key.host", "key.path")
    )
    token_array = F.array_union(
        F.regexp_extract_all("address", F.lit(_TOKEN_PATTERN), 0),
        F.array(F.lit(_MATCH_ALL_TOKEN)),
    )
    url_tokens = addresses.withColumn("token", F.explode(token_array))
    candidates = LookupTable(index_rules(rules, url_tokens), ["token"]).attach(
        url_tokens, spread=["key"]
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = (
        candidates.filter(F.regexp_like("address", "regex"))
        .groupBy("key")
        .agg(F.max(precedence))
    )

    joined = keyed_pages.join(
        materialize(best_matches.toDF(key_col, match_col)), key_col, "left"
    )
    output_cols = {
        "host": F.col(key_col)["host"],
        "path": F.col(key_col)["path"],
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return joined.withColumns(output_cols).drop(key_col, match_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, its ``regex`` and its literal ``token`` found in the fewest URLs.

    ``url_tokens`` has one row per URL and ``token``, with the URL identified by ``key``.
    """
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    unanchored_path = F.regexp_replace(path, r"\$\z", "")
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(unanchored_path, ".*"),
        F.when(path.endswith("$"), r"\z").otherwise(""),
    )
    literal_tokens = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path), F.lit(_LITERAL_TOKEN_PATTERN), 0
    )
    valid_rules = rules.filter(F.col("host").isNotNull() & F.col("verdict").isNotNull())
    compiled = valid_rules.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        literal_tokens.alias("all"),
    )
    rule_tokens = (
        compiled.withColumn("token", F.explode_outer("all"))
        .drop("all")
        .fillna(_MATCH_ALL_TOKEN, "token")
    )

    token_lookup = LookupTable(rule_tokens.select("token").distinct(), ["token"])
    frequencies = materialize(
        token_lookup.attach(url_tokens, "left_semi", spread=["key"])
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    with_counts = rule_tokens.join(frequencies, "token", "left")
    return with_counts.groupBy("rule", "verdict", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return F.replace(
        F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        F.lit("*"),
        F.lit(wildcard_regex),
    )
