"""URL filtering by host reputation with explicit rules on top.

The share of bad pages of a host is estimated by empirical Bayes. Labelled outcomes
are counted per host, registered domain and public suffix. Each level's rate is
shrunk towards that of the level above through a beta-binomial prior whose strength
comes from how much the rates differ within the level above. A host is blocked when
even the lower posterior bound of its bad share exceeds the limit, so a host with
few labels is judged mostly by its domain and suffix, and one without labels by them alone.
"""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketframe.operators.skew import checked_join
from docketframe.session import materialize

#: Second-level names under which each country's registry sells domains.
COUNTRY_SUFFIXES = {
    "ae": "ac co gov net org sch", "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or",
    "au": "asn com edu gov id net org", "bd": "ac com edu gov net org", "bh": "com edu gov net org",
    "bo": "com edu gob net org", "br": "art blog com edu eco gov ind jus leg mil net org tv", "cn": "ac com edu gov mil net org",
    "co": "com edu gov mil net nom org", "cr": "ac co ed fi go or sa", "cy": "ac com gov net org", "do": "com edu gob gov net org",
    "ec": "com edu fin gob gov info med net org", "eg": "com edu gov net org sci", "es": "com edu gob nom org",
    "fj": "ac com gov net org", "fr": "asso com gouv nom", "ge": "com edu gov net org", "gh": "com edu gov org",
    "gr": "com edu gov net org", "gt": "com edu gob net org", "hk": "com edu gov idv net org", "hn": "com edu gob net org",
    "hu": "co info org", "id": "ac biz co desa go mil my net or sch web", "il": "ac co gov k12 muni net org",
    "in": "ac co edu firm gen gov ind mil net nic org res", "ir": "ac co gov id net org sch", "jo": "com edu gov net org",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go info me mobi ne or sc", "kh": "com edu gov net org",
    "kr": "ac co es go hs kg mil ms ne or pe re sc", "kw": "com edu gov net org", "lb": "com edu gov net org",
    "lk": "ac com edu gov net org", "ma": "ac co gov net org press", "mm": "com edu gov net org", "mt": "com edu net org",
    "mx": "com edu gob net org", "my": "com edu gov mil name net org", "na": "co com org", "ng": "com edu gov name net org sch",
    "ni": "com edu gob net org", "np": "com edu gov net org", "nz": "ac co geek gen govt iwi kiwi maori net org school",
    "om": "co com edu gov net org", "pa": "ac com edu gob net org", "pe": "com edu gob mil net nom org",
    "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "biz com edu gov info net org waw", "pt": "com edu gov org",
    "py": "com coop edu gov net org", "qa": "com edu gov net org", "ro": "com info org", "rs": "ac co edu gov in org",
    "ru": "com msk net org pp spb", "sa": "com edu gov med net org pub sch", "sg": "com edu gov net org per",
    "sv": "com edu gob org", "th": "ac co go in mi net or", "tr": "av bel biz com dr edu gen gov info k12 name net org pol tv web",
    "tw": "club com edu game gov idv net org", "tz": "ac co go ne or sc", "ua": "com edu gov in kharkov kiev kyiv lviv net odessa org",
    "ug": "ac co com go ne or org sc", "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub net org",
    "ve": "co com edu gob info net org web", "vn": "ac com edu gov info name net org", "za": "ac co gov law net nom org school web",
    "zm": "ac co com gov org", "zw": "ac co gov org",
}
#: Domains whose subdomains belong to different owners.
SHARED_HOSTING = (
    "000webhostapp.com", "appspot.com", "azurewebsites.net", "blogspot.co.uk", "blogspot.com", "blogspot.com.au", "blogspot.com.br",
    "blogspot.de", "blogspot.fr", "blogspot.in", "bitbucket.io", "cloudfront.net", "deviantart.com", "firebaseapp.com", "fly.dev",
    "github.io", "gitlab.io", "glitch.me", "hatenablog.com", "herokuapp.com", "livejournal.com", "medium.com", "myshopify.com",
    "neocities.org", "netlify.app", "onrender.com", "pages.dev", "readthedocs.io", "s3.amazonaws.com", "substack.com", "surge.sh",
    "tumblr.com", "typepad.com", "vercel.app", "web.app", "weebly.com", "wixsite.com", "wordpress.com", "workers.dev",
)
#: Public suffixes of several labels; any other host's suffix is its last label.
SUFFIXES = (*(f"{name}.{country}" for country, names in COUNTRY_SUFFIXES.items() for name in names.split()), *SHARED_HOSTING)
STRENGTH_RANGE = (2.0, 10_000.0)
URL = r"^(?s)(.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, ASCII letters lowered; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 3)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent of it and starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(fits & path.startswith(slash + rule_path), F.lit(rule)).otherwise(found)
    return found


def site_of(host: Column, suffixes: Collection[str] = SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host; a numeric address is its own domain and suffix.

    The suffix is the longest of ``suffixes`` that ends the host, else the last label.
    """
    name = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    labels = F.split(name, r"\.")

    def last(count: int) -> Column:
        return F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - count + 1, F.lit(1)), count))

    domain, suffix = last(2), last(1)
    for count in sorted({s.count(".") + 1 for s in suffixes} - {1}):
        listed = last(count).isin(*[s for s in suffixes if s.count(".") + 1 == count])
        domain, suffix = F.when(listed, last(count + 1)).otherwise(domain), F.when(listed, last(count)).otherwise(suffix)
    address = name.rlike(r"^[\d.]+$|^\[")
    return F.when(address, name).otherwise(domain), F.when(address, name).otherwise(suffix)


def host_reputation(
    outcomes: DataFrame, bound_z: float = 1.645, others: DataFrame | None = None, suffixes: Collection[str] = SUFFIXES
) -> tuple[DataFrame, float]:
    """``(host, bad_share, bad_at_least)`` for hosts with labelled outcomes, and the overall bad share.

    ``outcomes`` holds ``host`` and boolean ``bad``; rows with a null are ignored and
    repeated rows count each time. Counts are combined before each shuffle, so one host
    may hold any share of the rows. Each ``host`` of ``others`` is judged too: without
    labels of its own, by the nearest level that has some (domain, suffix, all hosts).
    ``suffixes`` lists the public suffixes of several labels.
    """
    domain, suffix = site_of(F.col("host"), suffixes)
    counted = outcomes.where("host is not null and bad is not null").groupBy("host")
    hosts = counted.agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("k"))
    hosts = materialize(hosts.withColumn("suffix", suffix).withColumn("domain", domain), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    overall = (total.k + 0.5) / (total.n + 1) if total.n else 0.0
    by_suffix = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    by_suffix, of_suffix = _shrunk(by_suffix.withColumn("prior", F.lit(overall)), F.lit(0), "suffix")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    domains = domains.join(by_suffix.select("suffix", F.col("share").alias("prior")), "suffix")
    domains, of_domain = _shrunk(domains, F.col("suffix"), "domain")
    in_domain = hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain")
    judged, of_host = _shrunk(in_domain, F.col("domain"), "host")
    scores = judged.select("host", "share", _sureness(F.col("weight")).alias("sure"))
    if others is not None:
        unseen = checked_join(others.where("host != ''").select("host").distinct(), judged.select("host"), ["host"], "left_anti")
        unseen = unseen.select("host", domain.alias("domain"), suffix.alias("suffix"))
        # A host differs from its domain, and a domain from its suffix, so each level passed makes the estimate less sure.
        host_like, domain_like, suffix_like = (_sureness(F.lit(s)) for s in (of_host, of_domain, of_suffix))
        from_domain = F.struct("share", (_sureness(F.col("weight")) * host_like).alias("sure"))
        from_suffix = F.struct("share", (_sureness(F.col("weight")) * domain_like * host_like).alias("sure"))
        sure = _sureness(F.lit(float(total.n or 0))) * suffix_like * domain_like * host_like
        unseen = checked_join(unseen, domains.select("domain", from_domain.alias("from_domain")), ["domain"], "left")
        unseen = checked_join(unseen, by_suffix.select("suffix", from_suffix.alias("from_suffix")), ["suffix"], "left")
        nearest = F.coalesce("from_domain", "from_suffix", F.struct(F.lit(overall).alias("share"), sure.alias("sure")))
        scores = scores.union(unseen.select("host", nearest["share"], nearest["sure"]))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) * (1 - F.col("sure")))
    at_least = F.greatest(F.lit(0.0), F.col("share") - bound_z * spread)
    return scores.select("host", F.col("share").alias("bad_share"), at_least.alias("bad_at_least")), overall


def _sureness(weight: Column) -> Column:
    """One minus a beta distribution's variance as a part of the largest that its mean allows."""
    return weight / (weight + 1)


def _shrunk(counts: DataFrame, parent: Column, key: str) -> tuple[DataFrame, float]:
    """Add the posterior mean ``share`` and ``weight`` given ``prior``, the rate of the level above; and the prior's strength.

    The prior's strength follows from the rates' excess variance around ``prior``
    beyond binomial noise (method of moments), pooled over all parents.
    """
    rate, noise = F.col("k") / F.col("n"), F.col("prior") * (1 - F.col("prior"))
    by_parent = counts.groupBy(parent.alias("parent")).agg(
        F.sum(F.col("n") * (rate - F.col("prior")) ** 2 / noise).alias("excess"),
        (F.count("*") - 1).alias("free"),
        (F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("scale"),
    )
    pooled = by_parent.agg(*[F.sum(c).alias(c) for c in ("excess", "free", "scale")]).first()
    low, high = STRENGTH_RANGE
    strength = high
    if pooled.free and pooled.scale > pooled.free and pooled.excess > pooled.free:
        related = (pooled.excess - pooled.free) / (pooled.scale - pooled.free)
        strength = min(max(1 / related - 1, low), high) if related < 1 else low
    weight = F.col("n") + strength
    kept = counts.withColumn("share", (F.col("k") + strength * F.col("prior")) / weight).withColumn("weight", weight)
    return materialize(kept.drop("prior"), key), strength


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], limit: float = 0.5, suffixes: Collection[str] = SUFFIXES
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``bad_at_least`` and ``verdict`` (allow or block).

    ``pages`` holds ``page_id`` and ``url``; other columns are ignored. ``rules`` maps
    ``host/path`` to a verdict and decides where one fits; otherwise a page is blocked
    when the lower bound of its host's bad share is over ``limit``. Hosts without labels are
    judged by their domain or suffix; null or malformed urls (empty host and path) are
    allowed. Repeated rows stay. ``suffixes`` is as in ``host_reputation``.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    reputation, _ = host_reputation(outcomes, others=split, suffixes=suffixes)
    judged = checked_join(split, materialize(reputation.select("host", "bad_at_least"), "reputation"), ["host"], "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    by_host = F.when(F.coalesce("bad_at_least", F.lit(0.0)) > limit, "block").otherwise("allow")
    judged = judged.withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, by_host))
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_at_least")
