"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the characters of its texts, in which all that isn't a letter
is a space. Sequences of four characters are counted over all labelled texts, and Spark turns the
counts into discounted estimates for each order. They are kept in arrays sorted by hash. A text gets
the language whose model gives it the lowest cross-entropy per character. How sure a lead over the
other languages is, and how high the figure may be, is set on texts that are left out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import extended, stored
from curata.llm.words import text_bytes
from curata.session import read_table

ORDER, CHAR_BITS, SPACE = 4, 16, 32
#: At most this many sequences of each order are kept for a language: those that make up at
#: least this share of its text. What the others had goes to the next lower order.
MAX_SEQUENCES = 100_000
#: About as many texts, and at most a twentieth of all, set the calibration.
CALIBRATION_TEXTS = 2000
#: Texts are read together up to this many bytes.
CHUNK_BYTES = 1 << 20
UNDETERMINED = "und"


@cache
def letter_codes() -> np.ndarray:
    """For every code point 16 bits: the lower-case letter's, or a space's if it isn't a letter."""
    codes = np.full(0x110000, SPACE, np.uint16)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for letters in regex.findall(r"\p{L}+", every):
        low = [ord(c.lower()[0]) for c in letters]
        codes[ord(letters[0]) : ord(letters[0]) + len(low)] = [(c ^ (c >> 16) * 40_503) & 0xFFFF for c in low]
    return codes


def letters_of(text: np.ndarray) -> np.ndarray:
    """The codes of a text given as UTF-8 bytes, with one space between words and after the last."""
    points = np.frombuffer(text.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = np.append(letter_codes()[points], np.uint16(SPACE))
    is_space = codes == SPACE
    return codes[~is_space | np.append(False, ~is_space[:-1])]


def sequence_hashes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of all texts, the hash of the sequence that it ends, and each text's length.

    The hash holds 16 bits a character, the last one lowest, so those of shorter sequences and of
    contexts are parts of it. Before a text's first character stand spaces.
    """
    codes = [letters_of(t) for t in texts]
    ahead = np.full(ORDER - 1, SPACE, np.uint16)
    padded = np.concatenate([ahead[:0], *(part for c in codes for part in (ahead, c))]).astype(np.uint64)
    lengths = np.array([len(c) for c in codes], np.int64)
    if not len(padded):
        return padded, lengths
    total = np.zeros(len(padded) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        total = total << np.uint64(CHAR_BITS) | padded[k : k + len(total)]
    begins = np.cumsum(lengths + ORDER - 1)[:-1]
    return np.delete(total, (begins[:, None] - np.arange(1, ORDER)).ravel()), lengths


def _chunks(texts: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    begin = size = 0
    for k, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK_BYTES:
            yield begin, k + 1
            begin, size = k + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def _mask(k: int) -> int:
    """The bits of the last ``k`` characters."""
    return (1 << CHAR_BITS * k) - 1


@dataclass
class CharacterModel:
    """One language: per order, sorted sequence hashes with their discounted probability, and
    sorted context hashes with the share left to the next lower order."""

    sequences: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def log_probabilities(self, hashes: np.ndarray, uniform: float) -> np.ndarray:
        """Of the last character of each sequence, given those before it."""
        p = np.full(len(hashes), uniform)
        for k, (known, left) in enumerate(zip(self.sequences, self.contexts, strict=True), 1):
            context = hashes >> np.uint64(CHAR_BITS) & np.uint64(_mask(k - 1))
            p = _found(known, hashes & np.uint64(_mask(k)), 0.0) + _found(left, context, 1.0) * p
        return np.log(p)


def _found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    hashes, values = table
    if not len(hashes):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where(hashes[at] == keys, values[at], missing)


@dataclass
class LanguageModels:
    """The models by language, and the calibration of their cross-entropies."""

    models: dict[str, CharacterModel]
    uniform: float
    sharpness: float = 10.0
    limits: dict[str, float] = field(default_factory=dict)

    def cross_entropies(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the cross-entropy per character, and each text's number of characters."""
        total, length = np.zeros((len(texts), len(self.models))), np.zeros(len(texts), np.int64)
        for begin, end in _chunks(texts):
            hashes, sizes = sequence_hashes(texts[begin:end])
            length[begin:end] = sizes
            different, index = np.unique(hashes, return_inverse=True)
            ends = np.cumsum(sizes)
            for j, model in enumerate(self.models.values()):
                sums = np.append(0.0, np.cumsum(model.log_probabilities(different, self.uniform)[index]))
                total[begin:end, j] = sums[ends - sizes] - sums[ends]
        return total / np.maximum(length, 1)[:, None], length


def sequence_counts(rows: DataFrame) -> DataFrame:
    """How often each sequence (lang, sequence, n), given by its hash, occurs in ``rows`` (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch["lang"].to_pylist(), object), text_bytes(batch["text"])
            for lang in sorted(set(langs)):
                own = [texts[k] for k in np.flatnonzero(langs == lang)]
                for begin, end in _chunks(own):
                    found, counts = np.unique(sequence_hashes(own[begin:end])[0], return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts)], ["lang", "sequence", "n"])

    return rows.select("lang", "text").mapInArrow(run, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


def estimates(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Interpolated Kneser-Ney estimates from counted sequences (lang, sequence, n).

    Returns the sequences (lang, k, hash, p), k characters long, with their discounted probability,
    and the contexts (lang, k, hash, p) with the share left to order k - 1. The highest order
    counts occurrences, the others the different characters seen before a sequence.
    """
    sequences, contexts = [], []
    for k in range(ORDER, 0, -1):
        if k < ORDER:
            counts = counts.groupBy("lang", F.col("sequence").bitwiseAND(F.lit(_mask(k))).alias("sequence")).agg(F.count("*").alias("n"))
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5)
        per_lang = counts.groupBy("lang").agg(discount.alias("discount"), F.sum("n").alias("all"))
        known = counts.withColumn("context", F.shiftrightunsigned("sequence", CHAR_BITS))
        totals = known.groupBy("lang", "context").agg(F.sum("n").alias("total"))
        known = known.join(totals, ["lang", "context"]).join(F.broadcast(per_lang), "lang").filter(F.col("n") * MAX_SEQUENCES >= F.col("all"))
        known = known.select("lang", F.lit(k).alias("k"), "sequence", "context", ((F.col("n") - F.col("discount")) / F.col("total")).alias("p"))
        sequences.append(known.select("lang", "k", F.col("sequence").alias("hash"), "p"))
        contexts.append(known.groupBy("lang", "k", F.col("context").alias("hash")).agg((1 - F.sum("p")).alias("p")))
    for k in range(1, ORDER):
        sequences[0], contexts[0] = sequences[0].union(sequences[k]), contexts[0].union(contexts[k])
    return sequences[0], contexts[0]


def _arrays(table: pa.Table) -> dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]:
    """By language and order, the sorted hashes of a collected table and their values."""
    lang, k = np.array(table["lang"].to_pylist(), object), table["k"].to_numpy()
    hashes, values = table["hash"].to_numpy().view(np.uint64), table["p"].to_numpy()
    out = {}
    for key in sorted(set(zip(lang, k.tolist(), strict=True))):
        own = np.flatnonzero((lang == key[0]) & (k == key[1]))
        own = own[np.argsort(hashes[own])]
        out[key] = hashes[own], values[own]
    return out


def fit(docs: DataFrame) -> LanguageModels:
    """Models of the languages of ``docs`` (text, lang); rows without a text or language are ignored.

    A model has at most ``2 * ORDER * MAX_SEQUENCES`` entries a language, so it can be sent to every task.
    """
    docs = docs.select("text", "lang").dropna()
    share = min(0.05, CALIBRATION_TEXTS / max(1, docs.count()))
    is_apart = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * share)
    sequences, contexts = estimates(stored(sequence_counts(docs.filter(~is_apart)), "character_sequences"))
    known, left = _arrays(sequences.toArrow()), _arrays(contexts.toArrow())
    languages = sorted({lang for lang, _ in known})
    none = np.zeros(0, np.uint64), np.zeros(0)
    orders = range(1, ORDER + 1)
    letters = {int(c) for lang in languages for c in known.get((lang, 1), none)[0]}
    found = LanguageModels(
        {lang: CharacterModel([known.get((lang, k), none) for k in orders], [left.get((lang, k), none) for k in orders]) for lang in languages},
        1 / (1 + len(letters)),
    )
    apart = docs.filter(is_apart & F.col("lang").isin(languages))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, length = found.cross_entropies(text_bytes(batch["text"]))
            kept = np.flatnonzero(length)
            yield pa.record_batch([batch["lang"].take(pa.array(kept)), pa.array(far[kept].tolist(), pa.list_(pa.float64()))], ["lang", "far"])

    return calibrated(found, [tuple(r) for r in apart.mapInArrow(measure, "lang string, far array<double>").collect()] if languages else [])


def calibrated(found: LanguageModels, seen: list[tuple[str, list[float]]]) -> LanguageModels:
    """``found`` with the sharpness that makes scores probabilities, and with each language's limit.

    ``seen`` has the language and cross-entropies of texts that the models don't know.
    """
    if not seen:
        return found
    languages = list(found.models)
    own = np.array([languages.index(lang) for lang, _ in seen])
    far = np.array([x for _, x in seen])
    lead = far - far[np.arange(len(own)), own][:, None]
    # the smoothed target keeps the sharpness finite where every text is right
    loss = {s: np.mean(np.logaddexp.reduce(-s * lead, axis=1) + 0.01 * s * lead.mean(1)) for s in np.geomspace(0.5, 200, 60)}
    found.sharpness = float(min(loss, key=loss.get))
    for j, lang in enumerate(languages):
        values = far[own == j, j]
        if len(values) > 1:
            found.limits[lang] = float(values.mean() + 5 * values.std() + 0.1)
    return found


def identify(docs: DataFrame, found: LanguageModels) -> DataFrame:
    """``docs`` with lang_pred, score and accepted, from the whole of ``text``.

    ``lang_pred`` is the language of lowest cross-entropy, the first by name of equal ones; ``score``
    is its probability among the languages known. ``accepted`` is false where the text is unlike the
    calibration texts of that language, so probably in none of those known. A null text or one
    without a letter gives ``und``, 0 and false. Columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    at = docs.columns.index("text")
    languages = list(found.models)
    limits = np.array([found.limits.get(lang, np.inf) for lang in languages])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(at))
            names, score, accepted = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if languages and texts:
                far, length = found.cross_entropies(texts)
                best, least, is_text = far.argmin(1), far.min(1), length > 0
                names = [languages[b] if k else UNDETERMINED for b, k in zip(best, is_text, strict=True)]
                score = np.where(is_text, 1 / np.exp(-found.sharpness * (far - least[:, None])).sum(1), 0.0)
                accepted = is_text & (least <= limits[best])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], [*batch.schema.names, "lang_pred", "score", "accepted"])

    return docs.mapInArrow(run, extended(docs.schema, "lang_pred string, score double, accepted boolean"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from models of four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = fit(docs.filter(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), found).drop("text")
