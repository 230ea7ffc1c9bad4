"""BM25 over token ids: corpus-wide term statistics and a per-shard inverted index."""

from typing import NamedTuple

import numpy as np

from fleetmetrics.llm.texts import bounds, changes

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75


class TermCounts(NamedTuple):
    """Term frequencies per document, sorted by document and term."""

    document: np.ndarray
    term: np.ndarray
    frequency: np.ndarray


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics shared by all shards. Their size scales with the vocabulary."""

    idf: np.ndarray
    mean_length: float


def count_terms(ids: np.ndarray, offsets: np.ndarray) -> TermCounts:
    """Compute term frequencies for the documents delimited by ``offsets``."""
    # Use the smallest dtype that fits, since narrower keys sort faster.
    term_bits = 8 * ids.itemsize
    doc_indices = np.arange(
        len(offsets) - 1, dtype=np.min_scalar_type(len(offsets) << term_bits)
    )
    keys = np.repeat(doc_indices << term_bits, np.diff(offsets)) | ids
    keys.sort()
    run_starts = np.flatnonzero(changes(keys))
    unique_keys = keys.take(run_starts)
    tf = np.diff(run_starts, append=len(keys))
    return TermCounts(
        (unique_keys >> term_bits).astype(np.intp), unique_keys.astype(ids.dtype), tf
    )


def compute_idf(doc_freq: np.ndarray, n_documents: int) -> np.ndarray:
    """Compute each term's inverse document frequency (IDF). The result is never negative."""
    return np.log1p((n_documents - doc_freq + 0.5) / (doc_freq + 0.5))


def top_tfidf_terms(
    counts: TermCounts, statistics: CorpusStatistics, n_terms: int
) -> np.ndarray:
    """Return one row per document with its top ``n_terms`` terms in descending TF-IDF order.

    Ties go to the lowest term id. A document with too few terms is padded with its lowest term id.
    """
    weights = counts.frequency * statistics.idf.take(counts.term)
    doc_starts = np.flatnonzero(changes(counts.document))
    sizes = np.diff(doc_starts, append=len(weights))
    top_terms = []
    for _ in range(n_terms):
        top_idx = np.flatnonzero(
            weights == np.repeat(np.maximum.reduceat(weights, doc_starts), sizes)
        )
        top_idx = top_idx[changes(counts.document[top_idx])]
        top_terms.append(counts.term[top_idx])
        weights[top_idx] = -1.0
    return np.column_stack(top_terms)


class InvertedIndex:
    """Per-shard index that maps each term to a posting list of documents and BM25 scores."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, statistics: CorpusStatistics
    ):
        document, term, frequency = count_terms(ids, offsets)
        self.size = len(offsets) - 1
        self._terms = term
        self._weights = frequency * statistics.idf.take(term)
        self._document_bounds = bounds(np.bincount(document, minlength=self.size))
        length_norm = _K1 * (1 - _B + _B * np.diff(offsets) / statistics.mean_length)
        impacts = self._weights * (_K1 + 1) / (frequency + length_norm.take(document))
        term_order = np.argsort(term, kind="stable")
        self._postings = document.take(term_order)
        self._impacts = impacts.take(term_order)
        self._posting_bounds = bounds(np.bincount(term))

    def scores(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Score every document, using the top TF-IDF terms of ``seed_doc`` as the query."""
        span = slice(
            self._document_bounds[seed_doc], self._document_bounds[seed_doc + 1]
        )
        query = self._terms[span][
            np.argsort(-self._weights[span], kind="stable")[:query_terms]
        ]
        starts = self._posting_bounds[query]
        ends = self._posting_bounds[1:][query]
        term_slices = list(map(slice, starts.tolist(), ends.tolist()))
        hits = [
            np.concatenate([x[s] for s in term_slices])
            for x in (self._postings, self._impacts)
        ]
        return np.bincount(*hits, self.size)
