"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed with every dictionary in
turn, and the language whose dictionary gives the smallest result is chosen. A narrow margin
between the smallest two marks the choice as uncertain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demolens.llm.documents import document_schema, with_document

LEVEL = 6
PART = 8192  # bytes compressed at a time, so that the dictionary stays in reach
#: zstandard stores what hardly shrinks as it is. This always shrinks, so every match counts.
SHRINKS = bytes(64)
UNKNOWN = "und"

_other = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> str:
    """The words of a text in lower case, without digits and symbols; empty without a letter."""
    text = _other.sub(" ", text.lower()).strip()
    return text if any(map(str.isalpha, text)) else ""


def learn_languages(docs: DataFrame, texts: int = 300, size: int = 1 << 16) -> dict[str, bytes]:
    """A dictionary of up to ``size`` bytes for each ``lang`` of ``docs``, the most common first.

    Takes whole texts in the order of a hash of their ids, leaving out those that no longer fit,
    from up to ``texts`` documents of a language. If none fits, the shortest of them is taken alone.
    Needs ``doc_id``, ``text`` and ``lang``; rows with a null don't count.
    """
    known = docs.select("doc_id", "lang", "text").dropna()
    common = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    row = F.xxhash64("doc_id", "text").alias("row")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "row")
    sizes = known.select("doc_id", "lang", row, (F.octet_length("text") + 1).alias("size"))
    # At most ``texts`` rows of a few numbers for each language, whatever the number of documents.
    sizes = sizes.withColumn("place", F.row_number().over(first)).where(f"place <= {texts}").orderBy("place").collect()
    chosen, left = [], dict.fromkeys(common, size)
    for r in sizes:
        if r.size <= left[r.lang]:
            left[r.lang] -= r.size
            chosen.append((r.lang, r.row, r.place))
    for lang in (lang for lang, rest in left.items() if rest == size):
        shortest = min((r for r in sizes if r.lang == lang), key=lambda r: (r.size, r.place))
        chosen.append((lang, shortest.row, shortest.place))
    wanted = docs.sparkSession.createDataFrame(chosen, "lang string, row long, place int")
    sample = known.select("lang", row, "text").join(F.broadcast(wanted), ["lang", "row"]).groupBy("lang", "place").agg(F.first("text").alias("text"))
    found: dict[str, list[bytes]] = {lang: [] for lang in sorted(common, key=lambda x: (-common[x], x))}
    for r in sorted(sample.collect()):
        found[r.lang].append(letters_of(r.text).encode())
    # Zstandard takes no dictionary of under eight bytes.
    return {lang: b" ".join(own).rjust(8) for lang, own in found.items()}


class Compressors:
    """Compressed sizes of texts by language."""

    def __init__(self, languages: dict[str, bytes]):
        self.names = list(languages)
        self._own = []
        for sample in languages.values():
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(LEVEL)
            self._own.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False).compress)

    def _sizes(self, text: str) -> list[int]:
        data = f" {text} ".encode()
        parts = [SHRINKS + data[i : i + PART] for i in range(0, len(data), PART)]
        return [sum(len(compress(part)) for part in parts) for compress in self._own]

    def classify(self, text: str | None, margin: int) -> tuple[str, float, bool]:
        """The language, its share of the likelihood, and whether it wins by ``margin`` bytes."""
        text = letters_of(text or "")
        if not text or not self.names:
            return UNKNOWN, 0.0, False
        sizes = self._sizes(text)
        if min(sizes) * 10 < len(text):  # little but repetition, which any dictionary compresses
            sizes = self._sizes(" ".join(dict.fromkeys(text.split())))
        least = min(sizes)
        behind = sorted(size - least for size in sizes)
        # A byte less is eight bits of evidence.
        return self.names[sizes.index(least)], 1 / sum(2.0 ** (-8 * x) for x in behind), len(behind) < 2 or behind[1] >= margin


@lru_cache(maxsize=2)
def _compressors(broadcast) -> Compressors:
    return Compressors(broadcast.value)


def identify_language(docs: DataFrame, languages: dict[str, bytes], margin: int = 2) -> DataFrame:
    """Predict the language of each whole ``text``.

    ``languages`` comes from ``learn_languages``. Returns for each input row ``document`` (struct
    of the other columns), ``lang_pred``, ``score`` (0 to 1) and ``certain``, which is false if
    another language comes within ``margin`` bytes. Between equals the more common language is
    chosen. Of a text that shrinks more than tenfold each different word counts once, as any
    dictionary compresses mere repetition. Texts that are null or have no letter are ``und`` with score 0; so is every text if
    no language was learnt.
    """
    samples = docs.sparkSession.sparkContext.broadcast(languages)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _compressors(samples)
        for batch in batches:
            rows = [own.classify(text.as_py(), margin) for text in batch.column("text")]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["document", "lang_pred", "score", "certain"],
            )

    docs = with_document(docs)
    return docs.mapInArrow(classify, document_schema(docs, "lang_pred string, score double, certain boolean"))
