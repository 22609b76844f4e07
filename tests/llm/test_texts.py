import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.texts import RollingHash, Texts, iter_slices

TEXT_COLUMN_STRATEGY = st.lists(
    st.none()
    | st.text("ab \n\x00é", max_size=40)
    | st.text("ab", min_size=7, max_size=26),
    max_size=8,
)


@settings(deadline=None)
@given(TEXT_COLUMN_STRATEGY)
def test_words_match_split_and_map_one_to_one_to_digests(column):
    words = Texts.of(pa.array(["skipped", *column], pa.string())[1:]).words()
    expected = [(text or "").encode().split() for text in column]
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert (actual, words.counts.tolist()) == (
        sum(expected, []),
        [len(row_words) for row_words in expected],
    )
    digests = words.digests().tolist()
    assert len(set(actual)) == len(set(digests)) == len(set(zip(actual, digests)))


def test_rolling_hash_is_independent_of_phrase_position():
    words = Texts.of(pa.array(["a b c a b", "b a"])).words()
    ab, bc, ab_again, ba = RollingHash(words.digests()).digests(
        np.array([0, 1, 3, 5]), np.array([2, 3, 5, 7])
    )
    assert ab == ab_again and len({ab, bc, ba}) == 3


def test_removing_words_preserves_line_breaks_and_returns_code_point_offsets():
    texts = Texts.of(pa.array(["other", "é b\nc d\ne f"]))

    def remove_spans(*spans):
        return texts.without(1, texts.words(), spans)

    assert remove_spans((2, 4)) == ("é b\ne f", [(4, 8)])
    assert remove_spans((0, 1), (3, 4), (5, 6)) == (
        "b\nc\ne",
        [(0, 2), (5, 7), (9, 11)],
    )
    assert remove_spans((0, 6)) == ("", [(0, 11)])
    assert remove_spans() == ("é b\nc d\ne f", [])


def test_slices_cover_every_row_exactly_once():
    column = pa.array(["x" * 25, None, "", "x" * 3, "x" * 9])
    assert [
        row for row_slice in iter_slices(column, 10) for row in range(5)[row_slice]
    ] == list(range(5))
    assert not list(iter_slices(column[:0], 10))
