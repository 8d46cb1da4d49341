"""License scan: ordered signature rules behind a keyword filter.

Every license has four signatures, from a plain mention of its name to an SPDX tag. A rule's
regular expression runs on a text only if the text holds one of the rule's keywords. Of the
detections found, one that lies inside another of at least its priority is suppressed, so
"CC BY-NC 4.0" is not also reported as "CC BY". Words of four license families are counted as
well, wherever they stand in a row.

The scan is a projection of DataFrame functions: no row leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.llm.license_rules import CONFIDENCE, FORMS, LICENSES
from fleet_spark.llm.rows import packed

WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]"
BREAK = WORD.replace("[", "[^", 1)  # what stands between words
FAMILIES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_SPAN = "struct<from:int, to:int, priority:int, label:string>"


def rules() -> list[tuple[str, int, list[str], str, str]]:
    """(label, priority, keywords of which a match holds one, keyword that it holds as well, regular expression) of every signature."""
    out = []
    for line in LICENSES.strip().splitlines():
        label, keywords, tag, name, address = line.split(" | ")
        name = name.replace(" ?", r"[\s,\x22\x27-]*").replace(" ", r"[\s,\x22\x27-]+")
        notice = r"(?:licen[cs]ed|released|distributed|available|published) under\s+(?:the\s+)?(?:terms of\s+(?:the\s+)?)?"
        others = r"(?:[0-9a-z.+:-]+[ \t)]+(?:and|or|with)[ \t(]+)*"  # earlier identifiers of the tag's expression
        forms = (name, f"{notice}(?:{name})", address, rf"spdx-licen[cs]e-identifier:\s*\(*{others}(?:{tag})")
        site = "." + address.split("/")[0].split(r"\.")[-1] if label != "proprietary" else "eula"
        gates = ((keywords.split(","), ""), (keywords.split(","), "under"), ([site], ""), (["spdx"], ""))
        for priority, (form, (some, too)) in enumerate(zip(forms, gates)):
            out.append((label, priority, some, too, f"(?i)(?<!{WORD})(?:{form})(?!{WORD})"))
    return out


def keywords_in(low: Column) -> Column:
    """The rules' keywords that a lower-case text holds."""
    known = sorted({k for _, _, some, too, _ in rules() for k in (*some, too) if k})
    return F.array_compact(F.array(*[F.when(F.contains(low, F.lit(k)), F.lit(k)) for k in known]))


def detections(text: Column, here: Column) -> Column:
    """Places ``from``, ``to`` (characters from 0) with ``priority`` and ``label``, after suppression; ``here``: the text's keywords."""
    table = F.array(
        *[
            F.struct(F.lit(a).alias("label"), F.lit(p).alias("priority"), F.array(*map(F.lit, k)).alias("some"), F.lit(t).alias("too"), F.lit(r).alias("regex"))
            for a, p, k, t, r in rules()
        ]
    )
    gated = F.filter(table, lambda r: ((r["too"] == "") | F.array_contains(here, r["too"])) & F.arrays_overlap(here, r["some"]))
    matches = F.transform(gated, lambda r: F.struct(r.alias("rule"), F.regexp_extract_all(text, r["regex"], F.lit(0)).alias("found")))

    def spans(match: Column) -> Column:
        # the pieces between matches and the matches themselves add up to the places
        rule, found = match["rule"], match["found"]
        between = F.slice(F.split(text, rule["regex"], -1), F.lit(1), F.size(found))

        def step(seen: Column, x: Column) -> Column:
            end = seen["at"] + F.length(x["between"]) + F.length(x["found"])
            # a tag's detection is its own identifier, so that it doesn't hold those before it
            own = F.when(rule["priority"] == FORMS.index("tag"), F.regexp_extract(x["found"], r"[^\s(:]+$", 0)).otherwise(x["found"])
            span = F.struct((end - F.length(own)).alias("from"), end.alias("to"), rule["priority"].alias("priority"), rule["label"].alias("label"))
            return F.struct(end.alias("at"), F.array_append(seen["spans"], span.cast(_SPAN)).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return F.aggregate(F.arrays_zip(between.alias("between"), found.alias("found")), start, step, lambda s: s["spans"])

    everything = F.flatten(F.transform(F.filter(matches, lambda m: F.size(m["found"]) > 0), spans))
    # from left to right, longer and stronger first: whatever holds a detection comes before it
    order = F.array_sort(
        F.transform(everything, lambda d: F.struct(d["from"].alias("from"), (-d["to"]).alias("end"), (-d["priority"]).alias("rank"), d["label"].alias("label")))
    )

    def keep(seen: Column, d: Column) -> Column:
        inside = F.exists(seen["ends"], lambda e: (e["priority"] >= -d["rank"]) & (e["to"] >= -d["end"]))
        span = F.struct(d["from"].alias("from"), (-d["end"]).alias("to"), (-d["rank"]).alias("priority"), d["label"].alias("label"))
        ends = F.transform(
            seen["ends"],
            lambda e: F.struct(
                e["priority"].alias("priority"),
                F.when(e["priority"] == -d["rank"], F.greatest(e["to"], -d["end"])).otherwise(e["to"]).alias("to"),
            ),
        )
        return F.struct(ends.alias("ends"), F.when(inside, seen["spans"]).otherwise(F.array_append(seen["spans"], span.cast(_SPAN))).alias("spans"))

    ends = F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(-1).alias("to")) for p in range(len(FORMS))])
    start = F.struct(ends.alias("ends"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(order, start, keep, lambda s: s["spans"])


def scanned(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows as ``row`` with what the scan finds in their text; a null text is empty.

    ``n_words``; family phrases: ``n_base`` places, ``first_word`` and ``last_word`` (word numbers from 0,
    null if there is none), ``base_labels``; ``found``: the detections; ``labels``: labels of both, sorted;
    ``score``: confidence in the strongest evidence, 0 if there is none.
    """
    phrase = {p: "(?:" + p.replace(" ", f"{BREAK}+") + f")(?!{WORD})" for p in FAMILIES}
    start = f"(?i)(?<!{WORD})(?={'|'.join(phrase.values())})"
    count = lambda c: F.regexp_count(c, F.lit(f"{WORD}+")).cast("long")
    work = packed(df, text=F.concat(F.lit(" "), F.coalesce(F.col(text).cast("string"), F.lit(""))))
    work = work.select("row", "text", F.lower("text").alias("low"))
    work = work.select("row", "text", count(F.col("text")).alias("n_words"), keywords_in(F.col("low")).alias("here"))
    none = F.array().cast("array<string>")
    begins_piece = lambda regex: F.exists("pieces", lambda x: x.rlike(f"(?i)^{regex}"))
    named = F.arrays_overlap("here", F.array(F.lit("licen"), F.lit("cc")))  # every family phrase holds one of these
    pieces = F.when(named, F.split("text", start, -1)).otherwise(F.array("text"))
    found = F.when(F.size("here") > 0, detections(F.col("text"), F.col("here"))).otherwise(F.array().cast(f"array<{_SPAN}>"))
    work = work.select("row", "text", "n_words", pieces.alias("pieces"), found.alias("found"))
    families = F.array_compact(
        F.array(*[F.when(begins_piece(phrase[p]), F.lit(f)) for p, f in FAMILIES.items()])
    )
    work = work.select("*", (F.size("pieces") - 1).cast("long").alias("n_base"), F.array_sort(families).alias("base_labels"))
    some, sure = F.col("n_base") > 0, F.array(*map(F.lit, CONFIDENCE))
    return work.select(
        "row",
        "n_words",
        "n_base",
        F.when(some, count(F.element_at("pieces", 1))).alias("first_word"),
        F.when(some, F.col("n_words") - count(F.element_at("pieces", -1))).alias("last_word"),
        "base_labels",
        F.transform("found", lambda d: F.struct((d["from"] - 1).alias("from"), (d["to"] - 1).alias("to"), d["priority"], d["label"])).alias("found"),
        F.array_sort(F.array_union(F.col("base_labels"), F.coalesce(F.transform("found", lambda d: d["label"]), none))).alias("labels"),
        F.array_max(
            F.array_append(F.transform("found", lambda d: F.element_at(sure, d["priority"] + 1)), F.when(some, 0.5).otherwise(0.0))
        ).alias("score"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License families and signatures in every one of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scanned(docs).select(
        "row.doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )
