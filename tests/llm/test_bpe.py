import os

import pytest
import tiktoken
from rows import TEXTS, documents

from complaintlake.llm import bpe

ODD = TEXTS + ["it's  we'll\n\n  x", " " * 700, "aab" * 900, "12345 678,90", "<|endoftext|>", "日本語のテキスト、絵文字👩‍👩‍👧", "   x\t\t\n", "!?" * 400]


@pytest.fixture(scope="module")
def encoder():
    return bpe._encoder(bpe.default_vocabulary())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_ids_equal_those_of_the_public_library_and_decode_to_the_text(spark, library):
    got = {r.doc_id: r for r in bpe.encode_documents(documents(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        assert got[i].token_ids == library.encode_ordinary(text or ""), i
        assert bytes(got[i].decoded) == (text or "").encode(), i


def test_texts_are_encoded_once_for_their_ids_and_their_bytes(spark):
    both = bpe.encode_documents(documents(spark, ODD)).select("token_ids", "decoded")
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encode(text") == 1


def test_ascii_texts_are_split_like_all_others():
    texts = [f"a{chr(i)}{chr(j)} 1{chr(i)}" for i in range(128) for j in range(128)]
    assert all(bpe._splitter(True).findall(t) == bpe._splitter(False).findall(t) for t in texts)


def test_other_vocabularies(library):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own = bpe._encoder(path)
    theirs = tiktoken.Encoding("test2", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for text in filter(None, ODD):
        assert own.encode(text).tolist() == theirs.encode_ordinary(text)


def test_appending_and_editing_reuse_the_stored_prefixes(encoder):
    data = b"internationalisation" * 3
    last = encoder.last_tokens(data)
    assert encoder.last_tokens(data + b"alised", last) == encoder.last_tokens(data + b"alised")
    edited = data[:25] + b"X" + data[26:]
    assert encoder.last_tokens(edited, last[:25]) == encoder.last_tokens(edited)


def test_an_empty_table_gives_no_rows(spark):
    assert bpe.encode_documents(documents(spark, [])).count() == 0
