"""Synthetic labelled URLs for bootstrapping the URL filter before reviewed labels are available."""

from itertools import cycle, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

# Keywords typical of sites excluded from training corpora: gambling, adult, drugs, fraud, piracy and advertising.
BLOCKED_TOPICS = """
    casino poker bets betting jackpot slots roulette lottery adult porn xxx escort webcam hookup
    pills viagra pharma steroids cheap replica payday prize scam spam phishing warez keygen torrent
    ads adserver track clickbait
""".split()

# Keywords typical of benign sites.
ALLOWED_TOPICS = """
    news journal weather history science theory mathematics health library museum university school
    wiki docs manual forum recipes garden travel northern theatre music literature nation
    council research software engineering station together reference hiking
""".split()

# Most site names carry no topic signal. Neutral names train the model to allow unknown sites.
_SYLLABLES = (
    "an",
    "bel",
    "cor",
    "en",
    "ha",
    "lo",
    "mi",
    "nor",
    "re",
    "sha",
    "ti",
    "ven",
)

_SUBDOMAINS = ("", "www.", "m.", "blog.", "")
_DOMAINS = ("example.com", "example.net", "example.org")
_PATHS = (
    "/",
    "/en/{}",
    "/{}/2048.html",
    "/de/317",
    "/fr/95/",
    "/es/index.html",
    "/articles/60",
)


def generate_seed_urls(spark: SparkSession) -> DataFrame:
    """Generate synthetic (``url``, ``blocked``) rows. Both classes share URL templates and differ only in site name."""
    neutral_names = ["".join(pair) for pair in product(_SYLLABLES, repeat=2)]
    blocked = _build_url_table(spark, _generate_site_names(BLOCKED_TOPICS))
    allowed = _build_url_table(
        spark, _generate_site_names(ALLOWED_TOPICS) + neutral_names
    )
    return blocked.withColumn("blocked", lit(True)).union(
        allowed.withColumn("blocked", lit(False))
    )


def _generate_site_names(topics: list[str]) -> list[str]:
    """Generate site names that use each topic alone, as a prefix and as a suffix."""
    return topics + [
        f"{first}-{second}" for first, second in zip(topics, topics[5:] + topics[:5])
    ]


def _build_url_table(spark: SparkSession, site_names: list[str]) -> DataFrame:
    url_parts = zip(site_names, cycle(_SUBDOMAINS), cycle(_DOMAINS), cycle(_PATHS))
    urls = (
        f"https://{subdomain}{name}.{domain}{path.format(name)}"
        for name, subdomain, domain, path in url_parts
    )
    return spark.range(1).select(explode(split(lit(" ".join(urls)), " ")).alias("url"))
