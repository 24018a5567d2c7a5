"""Test the vectorized word tokenizer and the caching encoder against reference implementations."""

import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmart.llm import tokens
from channelmart.llm.batches import slices, as_utf8_text, with_computed_columns
from channelmart.llm.bloom import BloomFilter
from channelmart.llm.sampling import sample_examples
from channelmart.llm.tokens import Encoder, Vocabulary
from channelmart.llm.words import TokenizedTexts, mix64
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import generate_text

TEXT_CHARS = [*"ab Z09.,'\n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000é💊ሰ"]
TEXT_CHARS += ["'s", "'ll", "  ", "<|endoftext|>", "longerword"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_CHARS), max_size=40).map("".join)
    | st.text(max_size=20),
    max_size=8,
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_shingles_match_regex_reference(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        [
            word.decode()
            for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        ]
        for text in texts
    ]
    assert words.runs(words.bounds[:-1], words.counts).to_pylist() == expected

    shingles = [tuple(text[i : i + 3]) for text in expected for i in range(len(text))]
    hashes = words.shingles(3).tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_unicode_tokenization_lowercases_and_strips_punctuation():
    words = TokenizedTexts.in_any_script(pa.array(["«Ärger»—ΣΟΦΙΑ💊été"]))
    assert words.runs(words.bounds[:-1], words.counts).to_pylist() == [
        ["ärger", "σοφια", "été"]
    ]


def test_caching_encoder_matches_full_text_tokenization(
    vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_CACHED_IDS", 5000)
    monkeypatch.setattr(tokens, "CACHE_SLOT_BITS", 6)
    encoder = Encoder(vocabulary)

    @settings(deadline=None, max_examples=500)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            [*ids_of(text), 2] for text in texts
        ]

    assert_matches_reference()


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = Encoder(vocabulary).encode(pa.array(["Two  Words."]))
    assert (
        ids.tolist()
        == vocabulary.tokenizer().encode("Two  Words.", add_special_tokens=False).ids
    )


def test_special_tokens_can_be_encoded_as_text():
    ids, _ = Encoder(Vocabulary(specials_as_text=True)).encode(
        pa.array(["the <|endoftext|> mark"])
    )
    assert len(ids) > 3 and 50256 not in ids


def test_slices_cover_all_rows_without_splitting_any():
    texts = pa.array(["", "aaa", "b" * 50, "", "cc", "dd", "ee"])
    assert list(slices(texts, limit=4)) == [slice(0, 3), slice(3, 6), slice(6, 7)]
    assert list(slices(texts[:0])) == []


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    df = spark.sql("SELECT string(x'61FF62') AS text")
    result_df = with_computed_columns(
        df, as_utf8_text("text"), lambda texts: [texts.to_pylist()], "text string"
    )
    assert values(result_df) == [("a\ufffdb",)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix64(np.arange(50_000)).view(np.int64)
    matched_indices = BloomFilter.of(
        spark.createDataFrame(pa.table({"key": keys[:1000]})), 1000
    ).select(keys)
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1005
    )


def test_sample_is_bounded_favours_rare_labels_and_is_partition_independent(spark):
    rows = [
        (generate_text(n, 10), "rare" if n < 20 else "common") for n in range(1000)
    ] + [("copy", "common")] * 500
    examples_df = create_local_df(
        spark, [*rows, ("unlabelled", None)], "text string, kind string"
    )
    texts, labels = sample_examples(examples_df, "kind", max_rows=100, max_bytes=10**6)
    assert len(set(texts.to_pylist())) == 100 and (labels == "rare").sum() > 5
    assert sample_examples(examples_df.repartition(5), "kind", 100, 10**6)[0] == texts
    assert (
        800
        < sum(map(len, sample_examples(examples_df, "kind", 100, 1000)[0].to_pylist()))
        <= 1000
    )
