"""Approximate matching of benchmark passages against a batch of texts, within a single task.

By the q-gram lemma, a passage of ``m`` characters and a substring within ``k`` edits of it share
at least ``m + 1 - q * (k + 1)`` q-grams, all on ``k + 1`` adjacent diagonals of their alignment.
The search indexes the q-grams of whole items, counts shared q-grams in a sliding window over
overlapping diagonal bands, and aligns only the windows that reach this threshold (Rasmussen, Stoye
and Myers, 2006). No match within the edit budget is missed, regardless of its start position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from specimill.llm import arrays
from specimill.llm.texts import (
    GAP_CODE_POINT,
    NormalizedCodePoints,
    make_list_array,
    make_struct_array,
)

MATCHES_TYPE = (
    "array<struct<start: int, end: int, item_id: bigint, edits: int, is_leak: boolean>>"
)

# Batch sizes for counting q-gram hits and aligning bands within a task.
_HITS_PER_BATCH = 1_000_000
_BANDS_PER_BATCH = 4096


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Matching ignores case and the type or amount of whitespace.

    A passage is any ``passage_chars`` consecutive characters of an item, or any ``passage_words``
    consecutive words spanning fewer characters. An item shorter than ``passage_chars`` is also a
    passage. A passage leaks if a substring of a text is within its edit budget. Passages whose
    alphanumeric character count does not exceed that budget, such as a row of dashes, are ignored.

    Items shorter than ``min_chars`` must match exactly at word boundaries. They can also occur in
    uncontaminated text, so such a match is a mention. It counts as a leak only if it covers the
    entire text or ``mentions_leak`` is set. Use ``min_chars=1`` to treat all items the same way.
    """

    passage_chars: int = 100
    min_chars: int = 30
    edit_percent: int = 8
    q: int = 10
    passage_words: int = 13
    mentions_leak: bool = False

    def __post_init__(self):
        if (
            min(self.q, self.passage_words) < 1
            or not 1 <= self.min_chars <= self.passage_chars
        ):
            raise ValueError("need positive sizes, and min_chars <= passage_chars")
        if not 0 <= self.edit_percent < 100:
            raise ValueError("edit_percent must be 0 to 99")

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.edit_percent // 100

    def gram_size(self, lengths: np.ndarray) -> np.ndarray:
        """Return ``q``, reduced for passages where the allowed edits could change every q-gram."""
        return np.minimum(self.q, lengths // (self.budget(lengths) + 1))

    @property
    def step(self) -> int:
        """Band stride in diagonals. Bands span two strides, so every match fits in one band."""
        return max(1, self.budget(self.passage_chars))

    @property
    def reach(self) -> int:
        """Maximum distance an alignment reads from a shared q-gram, used to pad the texts."""
        return self.passage_chars + 3 * self.step


class ItemIndex:
    """Passage index over a batch of ``(item_id, text)`` rows, grouped by q-gram size."""

    def __init__(self, rows: pa.RecordBatch, matching: MatchConfig):
        self._item_ids = rows["item_id"]
        self._matching = matching
        items = NormalizedCodePoints(rows["text"], margin=0)
        self._is_short = items.sizes < matching.min_chars
        item, starts, sizes = _extract_passages(items, matching)
        is_short = self._is_short[item]
        gram_sizes = matching.gram_size(sizes)
        self._indexes = [
            _ExactIndex(items, item[is_short & (sizes == items.sizes[item])])
        ]
        for q in np.unique(gram_sizes[~is_short]).tolist():
            mask = ~is_short & (gram_sizes == q)
            self._indexes.append(
                _PassageIndex(items, starts[mask], sizes[mask], q, matching)
            )

    def grams(
        self,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each q-gram size with its hashes, rows, positions and minimum hits per match."""
        for index in self._indexes:
            yield from index.grams()

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matches in each text as a ``MATCHES_TYPE`` value."""
        text = NormalizedCodePoints(texts, margin=self._matching.reach)
        matches = _merged(*np.hstack([index.search(text) for index in self._indexes]))
        item, edits, start, end = matches[:, np.argsort(matches[2])]
        row = np.searchsorted(text.offsets, start, "right") - 1
        text_end = text.starts[row] + text.sizes[row]
        text_end -= text.codes[text_end - 1] == ord(" ")
        is_full_text = (start == text.starts[row]) & (end == text_end)
        match_structs = make_struct_array(
            start=text.as_written(row, start),
            end=text.as_written(row, end - 1) + 1,
            item_id=self._item_ids.take(item),
            edits=edits,
            is_leak=~self._is_short[item] | is_full_text | self._matching.mentions_leak,
        )
        return make_list_array(
            np.searchsorted(row, np.arange(len(texts) + 1)), match_structs
        )


def deduplicate_by_context(
    text: NormalizedCodePoints, positions: np.ndarray, reach: int
) -> np.ndarray:
    """Return indices into ascending ``positions`` of each context's first occurrence per text.

    A match in a repeated context also occurs earlier, and ties go to the first match. A repetitive
    text therefore costs no more to search than its first few repetitions.
    """
    context_hashes = arrays.rolling_hashes(text.codes, 2 * reach)[positions - reach]
    return _first_occurrence_indices(
        np.searchsorted(text.offsets, positions, "right"), context_hashes
    )


def _first_occurrence_indices(*keys: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the first occurrence of each composite key."""
    order = np.lexsort(keys)
    return np.sort(order[arrays.run_start_mask(*(key[order] for key in keys))])


def _extract_passages(
    items: NormalizedCodePoints, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item, start and size of each distinct informative passage, sorted by start."""
    widths = np.minimum(items.sizes, matching.passage_chars)
    counts = items.sizes - widths + 1

    spaces = np.flatnonzero(items.codes == ord(" "))
    word_starts = np.union1d(items.starts, spaces + 1)
    word_ends = np.union1d(spaces, items.offsets[1:])
    windows = arrays.window_starts(
        np.searchsorted(word_starts, items.offsets), matching.passage_words
    )
    window_sizes = (
        word_ends[windows + matching.passage_words - 1] - word_starts[windows]
    )
    is_shorter = window_sizes < matching.passage_chars

    starts = np.append(
        arrays.concat_ranges(items.starts, counts), word_starts[windows[is_shorter]]
    )
    sizes = np.append(np.repeat(widths, counts), window_sizes[is_shorter])
    alnum_cumsum = arrays.sizes_to_offsets(_is_alphanumeric(items.codes))
    informative = np.flatnonzero(
        alnum_cumsum[starts + sizes] - alnum_cumsum[starts] > matching.budget(sizes)
    )
    informative = informative[np.argsort(starts[informative])]
    starts = starts[informative].astype(np.int32)
    sizes = sizes[informative].astype(np.int32)

    item = np.searchsorted(items.offsets, starts, "right") - 1
    padded = np.pad(items.codes, (0, matching.passage_chars))
    distinct = _first_occurrence_indices(
        item, sizes, arrays.rolling_hashes(padded, matching.passage_chars)[starts]
    )
    return item[distinct], starts[distinct], sizes[distinct]


def _slices_equal(
    a: np.ndarray,
    a_starts: np.ndarray,
    b: np.ndarray,
    b_starts: np.ndarray,
    sizes: np.ndarray,
):
    """Return a mask of which corresponding slices of ``a`` and ``b`` are equal."""
    mismatches = (
        a[arrays.concat_ranges(a_starts, sizes)]
        != b[arrays.concat_ranges(b_starts, sizes)]
    )
    return arrays.count_per_sequence(mismatches, arrays.sizes_to_offsets(sizes)) == 0


def _select_best_matches(
    text: NormalizedCodePoints, candidates: list[np.ndarray]
) -> np.ndarray:
    """Select the best match per passage and text from stacked (passage, edits, start, end) arrays."""
    passage, edits, start, end = matches = np.hstack(candidates)
    row = np.searchsorted(text.offsets, start, "right")
    order = np.lexsort((end, start, edits, passage, row))
    return matches[:, order[arrays.run_start_mask(row[order], passage[order])]]


def _merged(item, edits, start, end) -> np.ndarray:
    """Merge overlapping matches of the same item."""
    item, edits, start, end = np.stack([item, edits, start, end])[
        :, np.lexsort((start, item))
    ]
    prev_max_end = np.maximum.accumulate(np.append(-1, item << 32 | end))[:-1]
    group_starts = np.flatnonzero(item << 32 | start >= prev_max_end)
    edits = np.minimum.reduceat(edits, group_starts)
    end = np.maximum.reduceat(end, group_starts)
    return np.stack([item[group_starts], edits, start[group_starts], end])


def _is_alphanumeric(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the alphanumeric code points."""
    return np.strings.isalnum(np.where(codes == GAP_CODE_POINT, 0, codes).view("U1"))


def _is_inside_word(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _is_alphanumeric(codes[positions - 1]) & _is_alphanumeric(codes[positions])


class _ExactIndex:
    """Exact-match index of whole items, keyed by prefix hash.

    The prefix length is the largest power of two that fits, so a text is hashed only a few times.
    """

    def __init__(self, items: NormalizedCodePoints, item_indices: np.ndarray):
        self._codes = items.codes
        self._starts = items.starts
        self._sizes = items.sizes
        self._by_size = {}
        prefix_sizes = 1 << np.log2(items.sizes[item_indices]).astype(np.int64)
        for size in np.unique(prefix_sizes).tolist():
            members = item_indices[prefix_sizes == size]
            hashes = self._hashes(members, size)
            order = np.argsort(hashes)
            postings = arrays.run_offsets(hashes[order])
            index = arrays.HashIndex(hashes[order[postings[:-1]]])
            self._by_size[size] = index, postings, members[order]

    def grams(self) -> Iterator[tuple]:
        for size, (_, _, members) in self._by_size.items():
            positions = self._starts[members]
            yield size, self._hashes(members, size), members, positions, np.ones_like(
                members
            )

    def search(self, text: NormalizedCodePoints) -> np.ndarray:
        """Return stacked (item, edits, start, end) for each item's first whole-word match per text."""
        best = np.empty((4, 0), np.int64)
        for size, (index, postings, members) in self._by_size.items():
            text_pos, entry = index.find(arrays.rolling_hashes(text.codes, size))
            counts = (postings[entry + 1] - postings[entry]) * ~_is_inside_word(
                text.codes, text_pos
            )
            for batch in arrays.slice_by_weight(counts, _HITS_PER_BATCH // size):
                item = members[
                    arrays.concat_ranges(postings[entry[batch]], counts[batch])
                ]
                start = np.repeat(text_pos[batch], counts[batch])
                sizes = self._sizes[item]
                is_match = _slices_equal(
                    text.codes, start, self._codes, self._starts[item], sizes
                )
                is_match &= ~_is_inside_word(text.codes, start + sizes)
                candidates = np.stack([item, np.zeros_like(item), start, start + sizes])
                best = _select_best_matches(text, [best, candidates[:, is_match]])
        return best

    def _hashes(self, members: np.ndarray, size: int) -> np.ndarray:
        prefixes = self._codes[self._starts[members, None] + np.arange(size)]
        return arrays.rolling_hashes(prefixes.ravel(), size)[::size]


class _PassageIndex:
    """Positional index of passages and their q-grams within a batch of items."""

    def __init__(
        self,
        items: NormalizedCodePoints,
        starts: np.ndarray,
        sizes: np.ndarray,
        q: int,
        matching: MatchConfig,
    ):
        self._codes = items.codes
        self._item = arrays.parent_indices(items.offsets).astype(np.int32)
        self._q = q
        self._starts = starts
        self._sizes = sizes
        self._budgets = matching.budget(sizes)
        self._needed = sizes + 1 - q * (self._budgets + 1)
        self._least_needed = np.full(len(items.sizes), matching.passage_chars, np.int32)
        np.minimum.at(self._least_needed, self._item[starts], self._needed)
        self._step = matching.step
        self._reach = matching.reach
        self._window = matching.passage_chars - q

        positions = np.flatnonzero(
            arrays.coverage_mask(starts, starts + sizes - q + 1, len(self._codes))
        )
        hashes = arrays.rolling_hashes(self._codes, q)[positions]
        order = np.argsort(hashes)
        self._places = positions[order].astype(np.int32)
        hashes = hashes[order]
        self._postings = arrays.run_offsets(hashes).astype(np.int32)
        self._grams = arrays.HashIndex(hashes[self._postings[:-1]])

    def grams(self) -> Iterator[tuple]:
        hashes = arrays.rolling_hashes(self._codes, self._q)
        item = self._item[self._places]
        yield self._q, hashes[self._places], item, self._places, self._least_needed[
            item
        ]

    def search(self, text: NormalizedCodePoints) -> np.ndarray:
        """Return stacked (item, edits, start, end) for each passage's best match per text."""
        best = np.empty((4, 0), np.int64)
        for bands in self._promising_bands(text):
            batches = np.split(
                bands, range(_BANDS_PER_BATCH, bands.shape[1], _BANDS_PER_BATCH), axis=1
            )
            best = _select_best_matches(
                text, [best, *(self._verify(text.codes, *batch) for batch in batches)]
            )
        best[0] = self._item[self._starts[best[0]]]
        return best

    def _promising_bands(self, text: NormalizedCodePoints) -> Iterator[np.ndarray]:
        """Yield stacked (passage, band, first hit's lane) for bands that meet the q-gram threshold.

        A lane is the index of a diagonal within its band.
        """
        text_pos, gram = self._grams.find(arrays.rolling_hashes(text.codes, self._q))
        posting_starts = self._postings[gram]
        counts = self._postings[gram + 1] - posting_starts
        if 2 * counts.sum() > len(text.codes):
            distinct = deduplicate_by_context(text, text_pos, self._reach)
            text_pos = text_pos[distinct]
            posting_starts = posting_starts[distinct]
            counts = counts[distinct]

        for batch in arrays.slice_by_weight(counts, _HITS_PER_BATCH // 2):
            batch = slice(
                batch.start,
                np.searchsorted(text_pos, text_pos[batch.stop - 1] + self._reach),
            )
            item_pos = self._places[
                arrays.concat_ranges(posting_starts[batch], counts[batch])
            ]
            band, lane = np.divmod(
                np.repeat(text_pos[batch], counts[batch]) - item_pos, self._step
            )
            # Count each hit in the lower half of its band and the upper half of the previous band.
            upper = np.array([[0], [1]])
            hits = (
                ((band - upper) * len(self._codes) + item_pos) * 2 + upper
            ) * self._step + lane
            yield from self._full_windows(
                *np.divmod(np.sort(hits, axis=None), 2 * self._step)
            )

    def _full_windows(
        self, cells: np.ndarray, lanes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield passage windows with enough hits, sliding over hits sorted by band and position."""
        band, item_pos = np.divmod(cells, len(self._codes))
        last_hits = np.arange(len(cells)) + self._least_needed[self._item[item_pos]] - 1
        in_window = cells.take(last_hits, mode="clip") - cells <= self._window
        first_hits = np.flatnonzero(in_window & (last_hits < len(cells)))
        gaps = np.where(
            first_hits > 0, cells[first_hits] - cells[first_hits - 1] - 1, self._window
        )
        first_passage = np.searchsorted(
            self._starts, item_pos[first_hits] - np.minimum(gaps, self._window)
        )
        counts = (
            np.searchsorted(self._starts, item_pos[first_hits], "right") - first_passage
        )
        lower_hits = arrays.sizes_to_offsets(lanes < self._step)

        for batch in arrays.slice_by_weight(counts, _HITS_PER_BATCH):
            hit = np.repeat(first_hits[batch], counts[batch])
            passage = arrays.concat_ranges(first_passage[batch], counts[batch])
            lookahead = (
                self._starts[passage] + self._sizes[passage] - self._q - item_pos[hit]
            )
            stop = np.searchsorted(cells, cells[hit] + lookahead, "right")
            # Windows with hits only in the upper half are handled by the next band.
            is_candidate = (stop - hit >= self._needed[passage]) & (
                lower_hits[stop] > lower_hits[hit]
            )
            yield np.stack(
                [
                    passage[is_candidate],
                    band[hit[is_candidate]],
                    lanes[hit[is_candidate]],
                ]
            )

    def _verify(self, codes: np.ndarray, passage, band, lane) -> np.ndarray:
        """Like ``_align``, but skip alignment for passages that match exactly at their first hit."""
        starts = self._starts[passage]
        sizes = self._sizes[passage]
        start = starts + band * self._step + lane
        is_exact = _slices_equal(codes, start, self._codes, starts, sizes)
        exact_matches = np.stack([passage, np.zeros_like(start), start, start + sizes])[
            :, is_exact
        ]
        return np.hstack(
            [exact_matches, self._align(codes, passage[~is_exact], band[~is_exact])]
        )

    def _align(
        self, codes: np.ndarray, passage: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Return stacked (passage, edits, start, end) for banded alignments within the edit budget.

        All bands advance together, one passage character at a time. Each cell encodes
        ``edits * width + starting diagonal``, so the minimum cell gives both values.
        """
        width = 3 * self._step
        diagonals = np.arange(width)[:, None]
        origin = self._starts[passage] + (band - 1) * self._step
        cells = np.repeat(diagonals, len(passage), axis=1)
        matches, offset = [], 0
        while len(passage):
            mismatches = (
                codes[origin + offset + diagonals]
                != self._codes[self._starts[passage] + offset]
            )
            costs = cells + mismatches * width
            np.minimum(costs[:-1], cells[1:] + width, out=costs[:-1])
            cells = np.minimum.accumulate(costs - diagonals * width) + diagonals * width
            offset += 1

            edits, start = np.divmod(cells.min(axis=0), width)
            within_budget = edits <= self._budgets[passage]
            finished = self._sizes[passage] == offset
            if finished.any():
                end = origin + offset + cells.argmin(axis=0)
                matches.append(
                    np.stack([passage, edits, origin + start, end])[
                        :, within_budget & finished
                    ]
                )
            if not (active := within_budget & ~finished).all():
                passage = passage[active]
                origin = origin[active]
                cells = cells[:, active]
        return np.hstack([np.empty((4, 0), np.int64), *matches])
