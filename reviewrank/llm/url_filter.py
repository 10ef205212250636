"""Classify URLs by explicit rules, falling back to the empirical-Bayes reputation of their host.

Only built-in DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import broadcast_or_salted_join
from reviewrank.sources.scratch import stage, stage_and_aggregate

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = """
    ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx
    com.sg com.tr com.tw edu.au github.io gov.au gov.uk ne.jp net.au or.jp org.au org.uk
""".split()

# Bounds on the prior strength, in labelled pages, and the default when it cannot be estimated.
_LEAST_STRENGTH = 1.0
_MOST_STRENGTH = 200.0
_DEFAULT_STRENGTH = 2.0

# Number of grid cells used to integrate a posterior numerically.
_INTEGRATION_STEPS = 100

_COUNT_AGGREGATES = (
    "sum(n_rows) AS n_rows",
    "sum(n_labelled) AS n_labelled",
    "sum(n_bad) AS n_bad",
)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str],
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, bad_rate, bad_rate_bound)`` for every page.

    ``rules`` maps a host and path prefix, such as ``example.org/ads/``, to ``allow`` or ``block``.
    A rule matches its host and all subdomains. The longest match takes precedence, with ties broken
    by rule order. An unmatched page is blocked if, at the given confidence, more than
    ``max_bad_rate`` of its host's pages are bad. ``outcomes`` has one ``(url, bad)`` row per
    labelled page; see ``compute_host_reputation``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are each
    classified. If there are no outcomes, only rules can block a page. URLs are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("A rule's verdict is 'allow' or 'block'")
    parsed_urls = pages.select("page_id", *split_url(F.col("url")))
    hosts = stage(compute_host_reputation(pages, outcomes, confidence, suffixes))
    enriched = broadcast_or_salted_join(
        parsed_urls, hosts, "host", "page_id"
    ).withColumn("rule", _match_best_rule(rules))
    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    has_bad_reputation = F.col("bad_rate_bound") > max_bad_rate
    is_blocked = F.when(F.isnull("rule"), has_bad_reputation).otherwise(
        F.col("rule").isin(block_rules)
    )
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return enriched.select(
        "page_id", "host", "path", "rule", verdict, "bad_rate", "bad_rate_bound"
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``, excluding query and fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute counts, posterior ``bad_rate`` and lower ``bad_rate_bound`` per host in either table.

    The beta priors are hierarchical: a suffix's is centred on the overall rate, a registered
    domain's on its suffix's rate, and a host's on its domain's rate. Each prior is updated only
    with outcomes outside the child group, so none is double-counted and an unlabelled host inherits
    its rate from related hosts. Each level's prior strength is estimated from the variance between
    its groups. Outcomes with a null ``bad`` are treated as unlabelled.
    """
    host, _ = split_url(F.col("url"))
    observations = pages.select(
        host, F.lit(1).alias("n_rows"), F.lit(None).cast("int").alias("bad")
    ).union(outcomes.select(host, F.lit(0), F.col("bad").cast("int")))
    count_exprs = (
        "sum(n_rows) AS n_rows",
        "count(bad) AS n_labelled",
        "count_if(bad = 1) AS n_bad",
    )
    host_counts = observations.groupBy("host").agg(*map(F.expr, count_exprs))
    hosts, overall = stage_and_aggregate(
        _with_domain_and_suffix(host_counts, suffixes), *_COUNT_AGGREGATES
    )
    domain_counts = stage(
        hosts.groupBy("domain", "suffix").agg(*map(F.expr, _COUNT_AGGREGATES))
    )
    suffix_counts = stage(
        domain_counts.groupBy("suffix").agg(*map(F.expr, _COUNT_AGGREGATES))
    )

    hierarchy = hosts.withColumnsRenamed({"n_labelled": "host_n", "n_bad": "host_bad"})
    hierarchy = hierarchy.withColumnRenamed("n_rows", "n_pages")
    for level, level_counts in (
        ("domain", domain_counts.drop("suffix")),
        ("suffix", suffix_counts),
    ):
        renamed = level_counts.withColumnsRenamed(
            {"n_labelled": f"{level}_n", "n_bad": f"{level}_bad"}
        )
        hierarchy = broadcast_or_salted_join(hierarchy, renamed, level, "host").drop(
            "n_rows"
        )
    totals = {
        "all_n": F.lit(overall.n_labelled or 0),
        "all_bad": F.lit(overall.n_bad or 0),
    }
    hierarchy = stage(hierarchy.withColumns(totals))

    rate = F.expr("(all_bad + 1) / (all_n + 2)")
    for parent, level, n_bad, n in (
        ("all", "suffix", "suffix_bad - domain_bad", "suffix_n - domain_n"),
        ("suffix", "domain", "domain_bad - host_bad", "domain_n - host_n"),
        ("domain", "host", "host_bad", "host_n"),
    ):
        prior_strength = _estimate_prior_strength(hierarchy, parent, level)
        posterior_strength = F.expr(n) + prior_strength
        rate = (F.expr(n_bad) + prior_strength * rate) / posterior_strength
    posteriors = hierarchy.select(
        *("host", "domain", "suffix"),
        *map(
            F.expr, ("n_pages AS n_rows", "host_n AS n_labelled", "host_bad AS n_bad")
        ),
        rate.alias("bad_rate"),
        (rate * posterior_strength).alias("alpha"),
        ((1 - rate) * posterior_strength).alias("beta"),
    )
    return with_beta_quantile(posteriors, 1 - confidence, "bad_rate_bound")


def with_beta_quantile(df: DataFrame, probability: float, output_col: str) -> DataFrame:
    """Add the ``probability`` quantile of each row's Beta(``alpha``, ``beta``) as ``output_col``.

    The density is integrated in log-odds space, where it is smooth for any parameters. The grid is
    finest at the mode and coarser towards the tails.
    """
    a = "greatest(alpha, 1e-12)"
    b = "greatest(beta, 1e-12)"
    stddev = f"sqrt(1 / {a} + 1 / {b})"
    left, right = (f"asinh((6 * {stddev} + 12 / {shape}) / unit)" for shape in (a, b))

    def log_odds(cell: str) -> str:
        return f"ln({a} / {b}) + unit * sinh(lowest + step * ({cell}))"

    density = (
        f"exp({a} * (least(t, 0) + log1p({b} / {a})) + {b} * (least(-t, 0) + log1p({a} / {b}))"
        f" - ({a} + {b}) * log1p(exp(-abs(t)))) * cosh(lowest + step * (i + 0.5D))"
    )
    midpoints = (
        f"transform(sequence(0, {_INTEGRATION_STEPS - 1}), i -> {log_odds('i + 0.5D')})"
    )
    cells_below = f"""aggregate(
        masses,
        ({probability!r}D * aggregate(masses, 0D, (total, mass) -> total + mass) AS missing, 0D AS n),
        (s, mass) -> (
            s.missing - mass AS missing,
            s.n + if(s.missing > 0, s.missing / greatest(mass, s.missing), 0) AS n
        )).n"""
    return (
        df.withColumn("unit", F.expr(f"least({stddev}, 1)"))
        .selectExpr(
            "*",
            f"-{left} AS lowest",
            f"({left} + {right}) / {_INTEGRATION_STEPS} AS step",
        )
        .withColumn("masses", F.expr(f"transform({midpoints}, (t, i) -> {density})"))
        .selectExpr(
            *df.columns, f"1 / (1 + exp(-({log_odds(cells_below)}))) AS {output_col}"
        )
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix``. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    labels = F.split(hostname, r"\.")

    def join_last_labels(n: Column) -> Column:
        return F.array_join(F.slice(labels, -F.least(n, F.size(labels)), n), ".")

    depth = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        depth = F.when(
            F.substring_index(hostname, ".", -n).isin(list(suffixes)), n
        ).otherwise(depth)
    is_ip_address = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(
                join_last_labels(depth + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(join_last_labels(depth)),
        }
    )


def _estimate_prior_strength(hierarchy: DataFrame, parent: str, level: str) -> float:
    """Estimate ``alpha + beta`` for a level's beta-binomial prior by the method of moments.

    For a parent with N outcomes in k groups, Pearson's chi-squared statistic exceeds k - 1 by about
    ``rho * (N - sum(n * n) / N - (k - 1))``, where ``rho = 1 / (alpha + beta + 1)``.
    """
    groups = (
        hierarchy.filter(f"{level}_n > 0 AND {parent}_bad BETWEEN 1 AND {parent}_n - 1")
        .selectExpr(
            level,
            f"{level}_n AS n",
            f"{level}_bad AS n_bad",
            f"{parent}_bad / {parent}_n AS p",
            f"1 - {level}_n / {parent}_n AS freedom",
        )
        .distinct()
    )
    excess_chi2 = "sum(pow(n_bad - n * p, 2) / (n * p * (1 - p)) - freedom)"
    (rho,) = groups.selectExpr(
        f"round(try_divide({excess_chi2}, sum((n - 1) * freedom)), 9)"
    ).first()
    if rho is None:
        return _DEFAULT_STRENGTH
    return max(1 / max(rho, 1 / (_MOST_STRENGTH + 1)) - 1, _LEAST_STRENGTH)


def _match_best_rule(rules: Mapping[str, str]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path_prefix = rule.partition("/")
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(
            slash + path_prefix
        )
        match_exprs.append(F.when(is_match, rule))
    return F.coalesce(*match_exprs, F.lit(None).cast("string"))
