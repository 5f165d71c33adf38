import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.batches import slice_by_text_size, rebatch_by_key
from ledgerspark.llm.words import HashedWords, split_words
from tests.llm.support import words

hypothesis_settings = settings(deadline=None, database=None)
texts_strategy = st.lists(st.none() | st.text("ab é\t\n\v\f\r\x1c\xa0😀", max_size=12))


@hypothesis_settings
@given(texts_strategy, st.integers(1, 20))
def test_slicing_preserves_texts_and_order(texts, size):
    slices = list(
        slice_by_text_size(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], size
        )
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(map(len, slices))


@hypothesis_settings
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatching_never_splits_a_key_across_batches(keys, size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(size)
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))
    assert all(groups)


@hypothesis_settings
@given(texts_strategy)
def test_splits_words_on_ascii_whitespace_only(texts):
    tokens, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        tokens[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(words, texts))


def test_span_hash_depends_on_words_and_word_order():
    hashed_words = HashedWords(pa.array(["a b c", "a\n b  c", "b a c", "a b", "ab c"]))
    hashes = hashed_words.between(
        hashed_words.bounds[:-1], hashed_words.bounds[1:]
    ).tolist()
    assert hashes[0] == hashes[1]
    assert len(set(hashes)) == 4
