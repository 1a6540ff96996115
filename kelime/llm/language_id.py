"""Language identification by compression.

Text compresses best when the compressor already knows its language.  Every
language has a raw-content zstandard dictionary made of sample texts; a text is
compressed with each of them and gets the language with the smallest result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelime.operators.ranking import top_k_per_group

#: Bound of the training sample: texts per language, and what a text adds to the dictionary.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 2_000
DICTIONARY_BYTES = 32_768
#: Texts are compressed in blocks, so that a long one does not become its own dictionary.
BLOCK = 2_048
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def folded(text: str) -> bytes:
    """Lower-case letters with single spaces for all else: neither shouting nor symbols hide a language."""
    letters = _NO_LETTERS.sub(" ", text.lower()).strip()
    if not letters.replace(" ", "").isalpha():
        # Regular expressions take some numbers, such as fractions and Roman numerals, for parts of words.
        letters = " ".join("".join(c if c.isalpha() else " " for c in letters).split())
    return f" {letters} ".encode() if letters else b""


def dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (text, lang), at most ``DICTIONARY_BYTES`` each.

    The sample is the same whatever the order of the rows.  Null texts and
    languages, and texts without letters, teach nothing.
    """
    sample = F.substr("text", F.lit(1), F.lit(SAMPLE_CHARS))
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", F.xxhash64(sample).alias("h"), sample.alias("text"))
    # Copies count once: the smallest different hashes are chosen first, and their texts fetched afterwards.
    chosen = top_k_per_group(known.select("lang", "h").distinct(), ["lang"], [F.col("h")], SAMPLE_TEXTS)
    rows = (known.join(F.broadcast(chosen.select("lang", "h")), ["lang", "h"])
            .groupBy("lang", "h").agg(F.min("text").alias("text")).collect())
    texts: dict[str, list[bytes]] = {}
    for row in sorted(rows):
        texts.setdefault(row.lang, []).append(folded(row.text))
    joined = {lang: b"".join(dict.fromkeys(parts))[:DICTIONARY_BYTES] for lang, parts in texts.items()}
    return {lang: sample for lang, sample in joined.items() if sample}


class Classifier:
    """Compressed sizes of a text under each language's dictionary."""

    def __init__(self, samples: dict[str, bytes]):
        self.langs = sorted(samples)
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_LAZY, min_match=4,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        self.compressors = []
        for lang in self.langs:
            known = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))

    def classify(self, text: str | None, min_margin: float) -> tuple[str, float]:
        """(language, score); the score is the winner's share against its nearest rival, 0.5 to 1."""
        data = folded(text or "")
        if not data or not self.langs:
            return UNKNOWN, 0.0
        blocks = [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors], float)
        best = int(sizes.argmin())
        rival = np.delete(sizes, best).min() if len(sizes) > 1 else np.inf
        margin = 1 - sizes[best] / rival
        if margin < min_margin:
            return UNKNOWN, 0.0
        # A tenth smaller is already clear: such a text scores about 0.88.
        return self.langs[best], float(1 / (1 + np.exp(-20 * margin)))


def identify(docs: DataFrame, labelled: DataFrame, min_margin: float = 0.0) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), from the whole text.

    ``labelled`` (text, lang) is what the dictionaries are made of.  A text
    whose best size is less than ``min_margin`` (a share) below the second is
    rejected as ``und``, as is one that is null or has no letters.  Ties go to
    the first language in order.  Repeated rows give repeated results, other
    columns are ignored, and without any labelled text all results are ``und``.
    """
    samples = dictionaries(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples)
        for batch in batches:
            found = [classifier.classify(t.as_py(), min_margin) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                                   pa.array([score for _, score in found], pa.float64())],
                                  ["doc_id", "lang_pred", "score"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
