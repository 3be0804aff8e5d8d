"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a sample of its
labelled text. A text is cut greedily into the longest phrases that occur in
the sample; a text of the same language needs fewer, longer phrases. The
number of phrases times log2 of the sample's length, per character, estimates
the cross entropy, and the lowest one wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import extended

#: Characters of labelled text that each automaton learns.
SAMPLE_CHARS = 30_000
#: Characters of a text that are parsed side by side with its other blocks.
BLOCK = 256
#: Labelled texts read per language to fill the sample.
SAMPLE_DOCS = 64


@dataclass
class LanguageModel:
    """Transition tables of the automata and the alphabet that they share.

    ``codes`` maps a code point to its column: 0 for anything but a letter, 1
    for letters that no sample holds.
    """

    langs: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    weights: list[float]


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions (state, code) -> state of the automaton of all substrings; -1 where none.

    The last row, which is also that of state -1, leads nowhere.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at != -1:
            to = moves[at][code]
            if length[at] + 1 == length[to]:
                link[state] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at != -1 and moves[at].get(code) == to:
                    moves[at][code] = copy
                    at = link[at]
                link[to] = link[state] = copy
        last = state
    table = np.full((len(moves) + 1, width), -1, dtype=np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


def _squeeze(codes: np.ndarray) -> np.ndarray:
    """Mask that keeps one code of each run of non-letters."""
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return keep


def fit(samples: dict[str, str]) -> LanguageModel:
    """Build one automaton per language from a sample of its text."""
    letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
    codes = np.zeros(0x110000, dtype=np.uint16)
    codes[[i for i in range(0x30000) if chr(i).isalpha()]] = 1
    for k, c in enumerate(letters, 2):
        codes[ord(c)] = k
    for i in np.flatnonzero(codes == 1).tolist():
        lower = chr(i).lower()
        if len(lower) == 1:
            codes[i] = codes[ord(lower)]
    model = LanguageModel(sorted(samples), codes, [], [])
    for lang in model.langs:
        own = codes[np.frombuffer(samples[lang].encode("utf-32-le", "replace"), dtype=np.uint32)]
        own = own[_squeeze(own)][:SAMPLE_CHARS]
        model.tables.append(suffix_automaton(own.tolist(), len(letters) + 2))
        model.weights.append(float(np.log2(max(len(own), 2))))
    return model


def _phrase_starts(table: np.ndarray, codes: np.ndarray, start: np.ndarray, stop: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """Mark where the phrases of a greedy parse begin.

    All blocks [start, stop) are first parsed side by side, as if each began a
    phrase. A block whose text ``goes_on`` in the next one hands its last state over; the
    next is parsed again from there, until it begins a phrase where it did
    before. From that place on nothing can differ.
    """
    begins = np.zeros(len(codes), dtype=bool)
    live, states, again = np.arange(len(start)), np.full(len(start), -1), False
    while len(live):
        at, end, handed, ended = start[live], stop[live], [], []
        while len(live):
            code = codes[at]
            to = table[states, code]
            miss = to < 0
            new = np.flatnonzero(miss)
            to[new] = table[0, code[new]]
            gone = at + 1 == end
            agreed = miss & begins[at] if again else np.zeros(len(at), dtype=bool)
            begins[at] = miss
            if gone.any() or agreed.any():
                hands_over = gone & ~agreed & goes_on[live]
                handed.append(live[hands_over] + 1)
                ended.append(to[hands_over])
                stay = ~(gone | agreed)
                live, at, end, to = live[stay], at[stay], end[stay], to[stay]
            at, states = at + 1, to
        live, states, again = np.concatenate(handed), np.concatenate(ended), True
    return begins


def costs(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-parsing cost (bits a character) of each text in each language, and its number of letters.

    The parse runs over the whole text; its blocks of ``BLOCK`` characters only
    let one NumPy step move many places on by one character.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype=np.uint32)
    ends = np.cumsum([0, *map(len, texts)])
    codes = model.codes[points]
    keep = _squeeze(codes)
    cuts = ends[:-1][ends[:-1] < len(codes)]
    keep[cuts] = True
    ends = np.append(0, np.cumsum(keep))[ends]
    letters = np.append(0, np.cumsum((codes != 0)[keep]))[ends]
    codes = codes[keep]
    sizes = np.diff(ends)
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    start = ends[:-1][owner] + BLOCK * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    stop = np.minimum(start + BLOCK, ends[1:][owner])
    goes_on = stop < ends[1:][owner]
    bits = np.empty((len(texts), len(model.langs)))
    for k, table in enumerate(model.tables):
        begun = np.append(0, np.cumsum(_phrase_starts(table, codes, start, stop, goes_on)))
        bits[:, k] = model.weights[k] * np.diff(begun[ends])
    return bits / np.maximum(sizes, 1)[:, None], np.diff(letters)


def _predict(shared, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, "und"], dtype=object)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                rows = batch.slice(low, 1000)
                bits, letters = costs(model, [t or "" for t in rows.column(text_col).to_pylist()])
                known = (letters > 0) & (len(model.langs) > 0)
                best, score, lowest = np.full(len(letters), -1), np.zeros(len(letters)), np.full(len(letters), np.nan)
                if len(model.langs):
                    best = np.where(known, bits.argmin(axis=1), -1)
                    lowest = np.where(known, bits.min(axis=1), np.nan)
                    odds = np.exp2(4 * (bits.min(axis=1)[:, None] - bits))
                    score = np.where(known, 1 / odds.sum(axis=1), 0.0)
                new = [pa.array(names[best], pa.string()), pa.array(score), pa.array(lowest, mask=~known)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, "lang_pred", "lang_score", "lang_bits"])

    return run


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", key_col: str = "doc_id") -> LanguageModel:
    """Fit the automata on up to ``SAMPLE_CHARS`` characters of each language.

    The sample is a fixed pseudo-random choice of about ``SAMPLE_DOCS`` texts
    a language by the hash of ``key_col``, so only they reach the driver. Rows
    without a language or text are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = rows.groupBy(lang_col).count().collect()
    place = F.xxhash64(F.lit("language sample"), F.col(key_col)) / F.lit(2.0**64) + 0.5
    chosen = F.lit(False)
    for lang, n in counts:
        chosen |= (F.col(lang_col) == lang) & (place < min(1.0, SAMPLE_DOCS / n))
    texts = rows.where(chosen).select(lang_col, F.substring(text_col, 1, SAMPLE_CHARS), place).collect()
    samples: dict[str, str] = {}
    for lang, text, _ in sorted(texts, key=lambda r: (r[2], r[1])):
        if len(samples.setdefault(lang, "")) < SAMPLE_CHARS:
            samples[lang] += text + "\n"
    return fit(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_bits`` to each row.

    lang_pred is the language with the lowest cross-parsing cost over the
    whole text (the first by name among equals), or ``und`` with score 0 for
    null, empty and letterless texts. lang_score (0 to 1) is the winner's
    share when costs are weighed against each other; lang_bits is its cost in
    bits a character. Letter case, digits and punctuation do not count. Rows and
    other columns stay; input columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_bits")
    schema = extended(docs, lang_pred="string", lang_score="double", lang_bits="double")
    return docs.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model), text_col), schema)
