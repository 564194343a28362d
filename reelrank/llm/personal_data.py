"""Finding personal data by its format, and from there by the words around it.

Entities of a known format are the seeds. The words next to them induce patterns such as ``call me on _``. Patterns
and the identifier-like strings that fill them form a bipartite graph over the whole corpus, which is scored in turns:
a pattern is as reliable as its distinct fillers are known to be of one kind, and a filler is as certain as its most
reliable pattern. So a number in a local notation is found because international ones stand in the same places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import slices
from reelrank.llm.corpus import text_or_empty
from reelrank.llm.entity_formats import FORMATS
from reelrank.operators.joins import salted_join
from reelrank.sources.literal import literal_table
from reelrank.sources.scratch import Workspace, materialize

# The places in which credentials are usually assigned.
KNOWN_PATTERNS = tuple(
    (f"{name} {sign} _", "secret")
    for name in ("password", "passwd", "secret", "token", "api_key")
    for sign in ("=", ":", '= "', ': "')
)

_WORTH_READING = "[0-9@=:]|AKIA"
_ASSIGNED = re.compile(
    r"""[=:][ \t]*+(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"',;]{5,}[^\s"',;.]))"""
)
_IDENTIFIER = re.compile(r"(?<![\w.@+/-])(?=[\w.+/-]*?[0-9@])[\w.@+/-]{5,}\w")
_CONTEXT_WORD = re.compile(r"\w+|[^\w\s]")
_DIGITS = re.compile(r"\d+")
_SETTLED = 0.01

_MENTION = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTIONS = "array<struct<kind string, start bigint, end bigint, value string, patterns array<string>>>"


@dataclass(frozen=True)
class Bootstrap:
    """A pattern is trusted once it has ``min_support`` known fillers of a kind and a confidence of ``min_confidence``.

    The confidence is those fillers' summed certainty over one more than the number of all its fillers. ``known``
    (pattern, kind) pairs are trusted from the start. Scoring goes on until no filler gets surer.
    """

    min_confidence: float = 0.6
    min_support: int = 4
    known: tuple[tuple[str, str], ...] = KNOWN_PATTERNS


def _words_from(text: str, start: int, count: int) -> list[str]:
    return [match[0] for match in islice(_CONTEXT_WORD.finditer(text, start), count)]


def _patterns(text: str, backwards: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: up to three whole words or signs before it and up to two after."""
    sides = [word[::-1] for word in _words_from(backwards, len(text) - start, 3)][
        ::-1
    ], _words_from(text, end, 2)
    before, after = (
        [_DIGITS.sub("0", word.lower()) for word in side] for side in sides
    )
    frames = [(before[-count:], []) for count in (1, 2, 3)] + [
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    patterns = {" ".join([*left, "_", *right]) for left, right in frames}
    return sorted(pattern for pattern in patterns if any(map(str.isalpha, pattern)))


def _mentions(text: str) -> list[tuple]:
    """The seeds of a text with their kinds, and without any its assigned values and identifier-like strings."""
    spans = [(kind, *span) for kind, find in FORMATS.items() for span in find(text)]
    taken = bytearray(len(text))
    backwards = text[::-1]
    for _, start, end in spans:
        taken[start:end] = b"\1" * (end - start)
    for match in chain(_ASSIGNED.finditer(text), _IDENTIFIER.finditer(text)):
        start, end = match.span(match.lastindex or 0)
        if taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            spans.append((None, start, end))
    return [
        (kind, start, end, text[start:end], _patterns(text, backwards, start, end))
        for kind, start, end in spans
    ]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        wanted = pc.match_substring_regex(batch["text"], _WORTH_READING).to_pylist()
        found = [
            _mentions(text.as_py()) if read else []
            for text, read in zip(batch["text"], wanted, strict=True)
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "mentions": pa.array(found, pa.list_(_MENTION))}
        )


def _scan(docs: DataFrame) -> DataFrame:
    """Per row a number and its ``mentions``. Their values are replaced by hashes before anything is stored."""

    def hashed(mention: Column) -> Column:
        return mention.withField("instance", F.xxhash64(mention["value"])).dropFields(
            "value"
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    found = texts.mapInArrow(_read, f"doc_id bigint, mentions {_MENTIONS}")
    return found.withColumns(
        {
            "mentions": F.transform("mentions", hashed),
            "row": F.monotonically_increasing_id(),
        }
    )


def _trusted_patterns(
    uses: DataFrame, settings: Bootstrap, workspace: Workspace
) -> DataFrame:
    """``pattern``, ``kind`` and ``confidence``, learned from every (``pattern``, ``instance``, seed ``kind``)."""
    edges = workspace.store(
        uses.groupBy("pattern", "instance").agg(F.min("kind").alias("kind"))
    )
    seeds = edges.filter(F.col("kind").isNotNull()).select(
        "instance", "kind", F.lit(1.0).alias("confidence")
    )
    edges = edges.drop("kind")
    fillers = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= settings.min_support)
    )
    known = literal_table(
        uses.sparkSession, settings.known, "pattern string, kind string"
    )
    trusted = known = known.withColumn("confidence", F.lit(1.0))

    def surest(rows: DataFrame, key: str) -> DataFrame:
        best = rows.groupBy(key).agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return workspace.store(best.select(key, "best.kind", "best.confidence"))

    certainty = 0.0
    # Certainties never fall and are at most 1, so they settle.
    while True:
        extracted = salted_join(edges, trusted, ["pattern"], "inner").drop("pattern")
        instances = surest(seeds.unionByName(extracted), "instance")
        before = certainty
        certainty = instances.agg(F.sum("confidence")).first()[0] or 0.0
        if certainty - before < _SETTLED:
            return trusted
        support = salted_join(edges, instances, ["instance"], "inner").groupBy(
            "pattern", "kind"
        )
        scored = (
            support.agg(
                F.sum("confidence").alias("evidence"), F.count("*").alias("support")
            )
            .filter(F.col("support") >= settings.min_support)
            .join(fillers, "pattern")
            .select(
                "pattern",
                "kind",
                F.round(F.col("evidence") / (F.col("n") + 1), 9).alias("confidence"),
            )
        )
        trusted = surest(
            scored.filter(F.col("confidence") >= settings.min_confidence).unionByName(
                known
            ),
            "pattern",
        )


def find_personal_data(docs: DataFrame, settings: Bootstrap = Bootstrap()) -> DataFrame:
    """Per row ``doc_id`` and its ``spans``: (kind, start, end, confidence, pattern), by kind as in ``FORMATS``.

    Within a kind they are ordered by start. Positions count code points, and ends are exclusive. Spans found by their
    format have no pattern and always stay; the others have the trusted pattern that found them, the surest if there
    are several, with ties going to the kind and then the pattern that sorts last. Texts are read once, whole.

    A null or empty text has no spans. Repeated rows and null ids are all returned, and copies add no evidence, since
    a pattern counts each filler once. Other columns are ignored, and an empty table gives no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        scanned = workspace.store(_scan(docs))
        uses = (
            scanned.select("row", F.inline("mentions"))
            .withColumn("pattern", F.explode("patterns"))
            .drop("patterns")
        )
        trusted = _trusted_patterns(uses, settings, workspace)
        hits = salted_join(
            uses.filter(F.col("kind").isNull()).drop("kind"),
            trusted,
            ["pattern"],
            "inner",
        )
        discovered = (
            hits.groupBy("row", "start", "end")
            .agg(F.max(F.struct("confidence", "kind", "pattern")).alias("best"))
            .groupBy("row")
            .agg(
                F.collect_list(
                    F.struct(
                        "best.kind", "start", "end", "best.confidence", "best.pattern"
                    )
                ).alias("more")
            )
        )

        def as_span(seed: Column) -> Column:
            place = (seed[name].alias(name) for name in ("kind", "start", "end"))
            return F.struct(
                *place,
                F.lit(1.0).alias("confidence"),
                F.lit(None).cast("string").alias("pattern"),
            )

        def ranked(span: Column) -> Column:
            return F.struct(
                F.array_position(F.lit(list(FORMATS)), span["kind"]).alias("rank"),
                span.alias("span"),
            )

        seeds = F.transform(
            F.filter("mentions", lambda mention: mention["kind"].isNotNull()), as_span
        )
        spans = F.sort_array(
            F.transform(F.concat(seeds, F.coalesce("more", F.array())), ranked)
        )["span"]
        return materialize(
            scanned.join(discovered, "row", "left").select(
                "doc_id", spans.alias("spans")
            )
        )
