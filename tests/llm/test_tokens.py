import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shortlist.llm import queries, tokens
from shortlist.llm.bpe import Vocabulary, split_spelling
from tests.llm.prose import generate_prose

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "É",
    "é",
    "Σ",
    "İ",
    "😀",
    "7",
    "!",
    "\x1c",
    "\xa0",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "</w>",
    "\x00",
    "日本",
    "’",
    "",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.characters(codec="utf-8")),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request, vocabularies) -> tuple[Vocabulary, Tokenizer]:
    path = vocabularies / request.param
    return Vocabulary(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def assert_tokenizers_match(tokenizer_pair, texts: list[str]):
    vocabulary, reference_tokenizer = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    ids = vocabulary.encode(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@given(TEXTS, st.integers(1, 9))
@settings(max_examples=150, deadline=None)
def test_chunked_encoding_matches_full_text_encoding(pair, text, chunk_size):
    assert_tokenizers_match(pair, [text, "", text[::-1]])
    vocabulary, reference_tokenizer = pair
    chunks = split_spelling(vocabulary.spell(text), chunk_size)
    encoded_chunks = [
        ids.values.to_numpy() for ids in vocabulary.encode_spellings(pa.array(chunks))
    ]
    assert (
        vocabulary.concatenate(list(zip(chunks, encoded_chunks))).tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_common_characters_match_reference_in_multiple_contexts(pair):
    code_points = [*range(0x400), *range(0x1FF0, 0x2130)]
    assert_tokenizers_match(
        pair, [f"{c} a{c}b 1{c}{c}. '{c}" for c in map(chr, code_points)]
    )


def test_long_unsplit_words_match_reference(pair):
    letters = "".join(random.Random(0).choices("etaoinshr", k=3_001))
    assert_tokenizers_match(
        pair,
        [
            "a" * 4_099,
            "b" + "a" * 1_000,
            "ha" * 777,
            "=" * 1_500 + " x",
            letters,
            "😀" * 300,
        ],
    )


def test_long_documents_are_encoded_in_chunks(table, vocabularies):
    path = str(vocabularies / queries.VOCABULARY)
    reference_tokenizer = Tokenizer.from_file(path)
    long_text = generate_prose(0, 3_000)
    docs = [
        (1, long_text),
        (1, long_text),
        (1, generate_prose(1, 900)),
        (None, long_text),
        (2, "o" * 5_001),
        (3, None),
    ]
    docs += [(4, ""), (5, " " * 900), (6, "Short one."), (6, "Short one.")]
    encoded_df = tokens.encode(table(docs), path, with_decoded=True, part_bytes=300)
    expected = [
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in docs
    ]
    rows = encoded_df.collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert all(
        row.decoded == reference_tokenizer.decode(row.ids, skip_special_tokens=False)
        for row in rows
    )
    assert tokens.encode(table([]), path).count() == 0


def test_byte_level_vocabulary_round_trips_text(spark, table, vocabularies):
    path = str(vocabularies / "byte_bpe_50k.json")
    texts = [generate_prose(0, 500), "  tabs\tand\n\n😀 <|endoftext|> "]
    decoded_df = tokens.decode(
        tokens.encode(table(list(enumerate(texts))), path, part_bytes=100), path
    )
    assert [row.decoded for row in decoded_df.orderBy("doc_id").collect()] == texts
    edge_cases_df = spark.createDataFrame(
        [(None,), ([],), ([64, -1, None, 99_999, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in tokens.decode(edge_cases_df, path).collect()] == [
        "",
        "",
        "ab",
    ]


def test_token_digests_match_reference_on_generated_documents(
    spark, generated_dir, generated, vocabularies
):
    reference_tokenizer = Tokenizer.from_file(str(vocabularies / queries.VOCABULARY))
    actual = {
        row[0]: row[1:] for row in queries.token_digests(spark, generated_dir).collect()
    }
    for doc_id, text in generated:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert actual[doc_id] == (
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in digest_inputs),
        )
