"""URL filters from a tree of path templates.

Rules name hosts and path beginnings to allow or block. Pages that no rule names
are judged by the template of their URL:

1. Per host, paths become a tree of segments. Below a node with many different
   segments the segment is variable and generalised to ``*``, but for branches
   blocked at a rate that chance cannot explain, which keep their names. A last
   segment names a page and is variable too, unless many pages share the URL.
2. Templates of a host that differ in one branch name only and whose labelled
   pages are blocked at rates that chance can explain are merged.
3. A template is rejected if the smoothed share of blocked pages among its labelled
   ones reaches the limit. The smoothing draws towards one half, so templates
   with few labels or none are allowed.

Labels are the pages that rules judge, and any that the caller adds, such as those
of ``poor_content`` for pages of all hosts.

A null URL, or one without ``://``, has an empty host and path and no template
of its own. Repeated rows are judged alike. Work runs on distinct URLs, counted
where they are read; everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.functions.joins import checked_broadcast, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A page with fewer words than this has no content of its own.
LEAST_WORDS = 20
#: Symbols per word, share of words inside links, and share of words that repeat earlier ones, above which a page is no prose.
MOST_SYMBOLS, MOST_LINKED, MOST_REPEATED = 0.1, 0.5, 0.9


@dataclass(frozen=True)
class TemplateSettings:
    #: Different segments below one node from which on they are variable, and pages of one URL from which on its last segment is not.
    variable_from: int = 16
    #: Standard errors by which two branches' rates may differ and still be merged.
    merge_within: float = 2.0
    #: Labelled pages, half of them blocked, that are added to each template's own.
    smoothing: float = 5.0
    #: Smoothed share of blocked pages from which on a template is rejected.
    reject_from: float = 0.8


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a URL column; both empty for a null or one without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def shown_html(html: str) -> Column:
    """A page without its comments, scripts and styles; one that never ends takes the rest up to the next.

    Every pattern here looks at a character a bounded number of times, so pages that
    open thousands of tags and close none take no longer than others.
    """
    parts = F.split(html, r"(?i)<!--|<(?=(?:script|style)\b)")
    after = lambda part: F.regexp_extract(part, r"(?is)^.*?(?:-->|</(?:script|style)\b[^<>]*>)(.*)$", 1)
    return F.array_join(F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(after(part))), " ")


def poor_content(html: str) -> Column:
    """Whether a page holds no text worth reading, by measures of its HTML; null for one without any text.

    It has few words, is strewn with symbols, consists mostly of links, or says the
    same words over and over.
    """
    shown = shown_html(html)
    text = F.regexp_replace(shown, "<[^<>]*>", " ")
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    linked = F.array_join(F.regexp_extract_all(shown, F.lit(r"(?i)<a\b[^<>]*>([^<>]*)</a>"), F.lit(1)), " ")
    measures = F.struct(
        F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("different"),
        F.regexp_count(text, F.lit(r"[#*$%&|]")).alias("symbols"),
        F.regexp_count(linked, F.lit(r"\S+")).alias("linked"),
    )

    def judged(m: Column) -> Column:
        n = m["words"]
        poor = (n < LEAST_WORDS) | (m["symbols"] > MOST_SYMBOLS * n) | (m["linked"] > MOST_LINKED * n) | (m["different"] < (1 - MOST_REPEATED) * n)
        return F.when(n > 0, poor)

    # A lambda binds the measures to a name, so that each is computed once.
    return F.get(F.transform(F.array(measures), judged), F.lit(0))


def longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits columns ``host`` and ``path``; null if none does.

    A rule is a host and the beginning of a path, as in ``example.org/shop/``; it
    holds for subdomains too.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, rest = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def stands_apart(n: Column, blocked: Column, all_n: Column, all_blocked: Column, branches: Column, settings: TemplateSettings) -> Column:
    """Whether a branch's share of blocked pages differs from that of its siblings by more than chance explains.

    Both shares are drawn towards one half by two pages, which keeps the error of
    small branches honest, and the limit grows with the number of branches, as the
    furthest of many is far from the rest by chance alone. A single page never stands apart
    from the many names of a folder.
    """
    own, others = (blocked + 1) / (n + 2), (all_blocked - blocked + 1) / (all_n - n + 2)
    variance = own * (1 - own) / (n + 2) + others * (1 - others) / (all_n - n + 2)
    return F.abs(own - others) > F.sqrt((settings.merge_within**2 + 2 * F.log(branches)) * variance)


def path_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """``host``, ``path`` and ``template``, an array of segments where variable ones are ``*``.

    ``urls`` has for each distinct ``host`` and ``path`` the counts ``n_pages``,
    ``n_labelled`` and ``n_blocked``, which are kept. Pages without a label count as not
    blocked when branches are compared, so unlabelled sections do not join blocked ones.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = urls.withColumn("segments", segments).withColumn("template", F.array().cast("array<string>"))
    size = F.size("segments")
    page = size - F.when((size > 1) & (F.element_at("segments", -1) == ""), 2).otherwise(1)
    few = F.col("n_pages") < settings.variable_from
    rows = rows.withColumn("names", F.transform("segments", lambda s, i: F.when(few & (i == page) & (s != ""), "*").otherwise(s)))
    counts = [F.count("*").alias("urls"), F.sum("n_pages").alias("n"), F.sum("n_blocked").alias("blocked")]
    totals = [F.count("*").alias("branches"), F.sum("urls").alias("all_urls"), F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked")]
    apart = stands_apart(*map(F.col, ("n", "blocked", "all_n", "all_blocked", "branches")), settings)
    rows, done, level = materialize(rows), [], 0
    while True:
        rows = rows.withColumn("child", F.get("segments", F.lit(level)))
        children = rows.groupBy("host", "template", "child").agg(*counts)
        # Below a node with few URLs nothing is variable but the pages' names, so only the others go on.
        # They are few, and few of their branches stand apart; sent to the rows, they spare the largest host's URLs from meeting in one task.
        nodes = checked_broadcast(children.groupBy("host", "template").agg(*totals).filter(F.col("all_urls") >= settings.variable_from))
        variable = F.col("branches") >= settings.variable_from
        own = checked_broadcast(children.join(nodes, ["host", "template"]).filter(variable & apart).select("host", "template", "child", F.lit(True).alias("own")))
        rows = rows.join(nodes.select("host", "template", variable.alias("variable")), ["host", "template"], "left").join(own, ["host", "template", "child"], "left")
        name = F.when(F.col("own"), F.col("child")).when(F.col("variable"), "*").otherwise(F.get("names", F.lit(level)))
        rest = F.slice("names", level + 1, F.greatest(size - level, F.lit(0)))
        ended = F.col("variable").isNull() | (size == level + 1)
        template = F.when(F.col("variable").isNull(), F.concat("template", rest)).otherwise(F.concat("template", F.array(name)))
        rows = materialize(rows.select(*urls.columns, "segments", "names", template.alias("template"), ended.alias("ended")))
        done.append(rows.filter("ended").select(*urls.columns, "template"))
        rows, level = rows.filter("not ended"), level + 1
        if rows.isEmpty():
            return reduce(DataFrame.union, done)


def judged_templates(labelled: DataFrame, settings: TemplateSettings) -> DataFrame:
    """``host, template, merged, purity, rejected`` for each template.

    ``labelled`` has for each template ``n_labelled`` and ``n_blocked``. Branches
    are the segments that are not variable; templates with equal shape are
    candidates for a merge, in the order of their rates, and a group ends where the
    next rate is too far from the one before.
    """
    shape = F.transform("template", lambda s: F.when(s == "*", s).otherwise("?"))
    rows = labelled.withColumn("shape", shape).withColumn("rate", F.col("n_blocked") / F.nullif("n_labelled", F.lit(0)))
    # Templates of one host and shape: as many as the host has branches, each below ``variable_from`` a node.
    siblings = Window.partitionBy("host", "shape").orderBy("rate", "template")
    rows = rows.withColumn("last_rate", F.lag("rate").over(siblings)).withColumn("last_n", F.lag("n_labelled").over(siblings))
    pooled = (F.col("rate") * F.col("n_labelled") + F.col("last_rate") * F.col("last_n")) / (F.col("n_labelled") + F.col("last_n"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.nullif("n_labelled", F.lit(0)) + 1 / F.nullif("last_n", F.lit(0))))
    apart = F.col("rate") - F.col("last_rate") > settings.merge_within * error
    rows = rows.withColumn("merged", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(siblings))
    groups = rows.groupBy("host", "shape", "merged").agg(F.sum("n_labelled").alias("all_labelled"), F.sum("n_blocked").alias("all_blocked"))
    purity = (F.col("all_blocked") + settings.smoothing / 2) / (F.col("all_labelled") + settings.smoothing)
    judged = rows.select("host", "shape", "merged", "template").join(groups.withColumn("purity", purity), ["host", "shape", "merged"])
    return judged.select("host", "template", "merged", "purity", (F.col("purity") >= settings.reject_from).alias("rejected"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_column: str = "page_id",
    url_column: str = "url",
    blocked_column: str | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, and the ``template`` and ``purity`` behind it.

    ``rules`` are pairs of ``allow`` or ``block`` and what they name; the list is
    part of the query, so it suits up to some hundreds. ``blocked_column`` names a
    boolean column of the pages with further labels, null where there is none.
    """
    host, path = host_and_path(url_column)
    label = F.col(blocked_column) if blocked_column else F.lit(None).cast("boolean")
    rows = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), label.alias("label"))
    rows = materialize(rows.withColumn("by", longest_rule(rules)).select("id", "host", "path", "label", "by.rule", "by.verdict"))
    blocked = F.coalesce(F.col("verdict") == "block", F.col("label"))
    urls = rows.groupBy("host", "path").agg(F.count("*").alias("n_pages"), F.count(blocked).alias("n_labelled"), F.count_if(blocked).alias("n_blocked"))
    placed = materialize(path_templates(urls, settings))
    judged = judged_templates(placed.groupBy("host", "template").agg(F.sum("n_labelled").alias("n_labelled"), F.sum("n_blocked").alias("n_blocked")), settings)
    known = placed.select("host", "path", "template").join(checked_broadcast(judged), ["host", "template"])
    found = rows.join(known, ["host", "path"], "left")
    return found.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "purity",
    )
