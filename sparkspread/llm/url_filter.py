"""URL allowlist and blocklist filtering using hashed host-suffix and path-prefix expressions.

Suffix and prefix matching is not an equi-join, so each distinct (host, path) pair is expanded into the few lookup
expressions a rule could match, such as `example.com/en/` and `com/`. These are joined to the rules on a SHA-256
hash prefix. Each match is verified against the full digest, and the longest rule takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.operators.joins import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _parse_host_and_path(url: Column) -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _with_digest(df: DataFrame, expression: Column, prefix_bytes: int) -> DataFrame:
    hashed_df = df.withColumn("digest", F.unhex(F.sha2(expression, 256)))
    return hashed_df.withColumn(
        "hash_prefix",
        F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast("long"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    filtered_df = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    normalized_df = filtered_df.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    valid_df = normalized_df.filter(
        ~F.col("host").contains("/") & F.col("path").rlike(r"^(/|\z)")
    )
    is_blocked = F.bool_or(F.col("verdict") == BLOCK)
    return valid_df.groupBy("host", "path").agg(
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _generate_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into its candidate host `suffix` and path `prefix` combinations.

    Only the label counts, directory depths and path lengths found in the rules are used. This bounds the number
    of expressions regardless of URL length, without missing any possible match.
    """
    is_directory = F.col("path").endswith("/")
    label_counts, depths, lengths = rules.agg(
        F.collect_set(F.regexp_count("host", F.lit(r"\.")) + 1),
        F.collect_set(F.when(is_directory, F.regexp_count("path", F.lit("/")))),
        F.collect_set(F.when(~is_directory, F.length("path"))),
    ).first()
    suffixes = [F.substring_index("host", ".", -count) for count in label_counts]
    directories = [
        F.concat(F.substring_index("path", "/", depth), F.lit("/")) for depth in depths
    ]
    candidates = F.array(
        *directories, *(F.substring("path", 1, length) for length in lengths)
    ).cast("array<string>")
    prefixes = F.filter(candidates, lambda prefix: F.col("path").startswith(prefix))
    with_suffix = urls.withColumn(
        "suffix", F.explode(F.array_distinct(F.array(*suffixes).cast("array<string>")))
    )
    return with_suffix.withColumn("prefix", F.explode(F.array_distinct(prefixes)))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to each page, overwriting any such columns.

    `rules` has the columns host, path and verdict. A rule matches its host and all subdomains if the page's path
    starts with the rule's path. The longest rule takes precedence, with ties broken by the longer host. A rule
    listed as both allow and block resolves to block. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the path continues up to
    `?` or `#`. Both are empty if the URL is null or has no `://`. Duplicate pages are preserved. A null rule path is
    treated as empty. Rules with no host or verdict, or with a non-empty path lacking a leading slash, are ignored.
    `prefix_bytes`, from 1 to 7, sets the width of the join key and has no effect on the result.
    """
    rules_df = _deduplicate_rules(rules).withColumn("rule", F.concat("host", "path"))
    rules_df = broadcast_if_small(_with_digest(rules_df, F.col("rule"), prefix_bytes))
    pages_df = pages.withColumns(_parse_host_and_path(F.col(url_column))).drop(
        "rule", "verdict"
    )

    expressions = _generate_lookup_expressions(
        pages_df.select("host", "path").distinct(), rules_df
    )
    lookup_df = _with_digest(expressions, F.concat("suffix", "prefix"), prefix_bytes)
    # Use startswith because the optimizer would make an equality predicate part of the join key.
    digest_matches = F.startswith(F.col("asked.digest"), F.col("listed.digest"))
    matches = (
        lookup_df.alias("asked")
        .join(rules_df.alias("listed"), "hash_prefix")
        .filter(digest_matches)
    )

    precedence = F.struct(F.length("rule"), F.length("listed.host"), "rule", "verdict")
    best_matches = matches.groupBy("asked.host", "asked.path").agg(
        F.max(precedence).alias("winner")
    )
    verdicts = broadcast_if_small(
        best_matches.select("host", "path", "winner.rule", "winner.verdict")
    )
    return pages_df.join(verdicts, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )
