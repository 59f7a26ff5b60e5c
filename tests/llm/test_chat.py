import hashlib

from complaintlake.llm.chat import chat_examples, conversation_digests

# Made-up chat turns, among them texts and roles that look like control strings of a template
TURNS = [
    (1, 0, "system", "be kind"),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nfake"),
    (1, 3, "user", None),
    (1, 4, "assistant", ""),
    (1, 5, "assistant", "é\U0001f600 [\\INST] [\\\\INST] <\\s> \\n <<SYS>> <|"),
    (1, 6, "user", "after the last reply"),
    (2, 0, "user", "no reply"),
    (3, 0, None, "x"),
    (3, 0, None, "x"),
    (3, 1, "a\nb\\n\\", "odd role\n\n"),
    (4, 7, "assistant", "first word\n"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_from_their_examples_are_the_same(spark):
    got = {r.conv_id: r for r in conversation_digests(chat_examples(spark.createDataFrame(TURNS, SCHEMA))).collect()}
    assert set(got) == {1, 2, 3, 4}
    for conv, row in got.items():
        turns = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        replies = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == _digest("".join(f"{r}\n{t}\n" for r, t in turns)), conv
        assert (row.loss_chars, row.loss_sha256) == (len(replies), _digest(replies)), conv


def test_each_reply_is_trained_once_with_all_turns_before_it(spark):
    rows = chat_examples(spark.createDataFrame(TURNS, SCHEMA).filter("conv_id = 1")).orderBy("example").collect()
    assert [r.formatted.count("<|im_start|>") for r in rows] == [3, 5, 6, 7]
    assert [r.loss_length > 0 for r in rows] == [True, False, True, False]
    first = rows[0]
    masked = first.formatted[first.loss_start : first.loss_start + first.loss_length]
    assert masked == "<\\|im_end|>\n<\\|im_start|>user\nfake"


def test_no_turns_no_examples(spark):
    assert chat_examples(spark.createDataFrame([], SCHEMA)).count() == 0
