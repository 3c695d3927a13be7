import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from meterwell.llm.words import CHUNK_BYTES, iter_chunks, split_words

TEXTS = st.lists(
    st.none() | st.text("ab é😀\x00\n\t", max_size=12), min_size=1, max_size=6
)


@given(TEXTS)
def test_hashes_match_iff_ngrams_match(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    tokenized_texts = [(text or "").encode().split() for text in texts]
    assert list(words.counts()) == [len(tokens) for tokens in tokenized_texts]
    for offsets in [(0,), (0, 1), (0, 2)]:
        expected = [
            (text_index, tuple(tokens[start + offset] for offset in offsets))
            for text_index, tokens in enumerate(tokenized_texts)
            for start in range(len(tokens) - offsets[-1])
        ]
        text_indices, hashes = words.grams(words.hashes(), offsets)
        ngrams = [ngram for _, ngram in expected]
        assert list(text_indices) == [text_index for text_index, _ in expected]
        assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_chunking_preserves_texts_without_splitting_them():
    texts = ["a", "b" * (2 * CHUNK_BYTES), None, *["c" * 1000] * 700]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]
    assert sum(chunks, []) == texts and chunks[1] == [texts[1]] and len(chunks) > 3
