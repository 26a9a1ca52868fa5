"""Chat format: exact round trips, loss ranges, attachments and odd turns. All turns are made up."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.chat import digest_conversations, escape, format_turns, read_turn, unescape

pieces = st.lists(st.sampled_from(["\\", "###", "#", "</turn>", "<", "<|", "|>", ": ", "\n", "a", "é", "### user: "]), max_size=12)


@settings(max_examples=400, deadline=None)
@given(pieces.map("".join), pieces.map("".join))
def test_any_text_reads_back(first, second):
    assert unescape(escape(first)) == first
    assert read_turn(f"### user: {escape(first)}</turn>\n") == ("user", first)
    joined = f"### a: {escape(first)}</turn>\n### b: {escape(second)}</turn>\n"
    try:
        assert read_turn(joined) is None
    except ValueError:
        pass


def test_digests_of_read_back_turns(spark):
    turns = [(1, 0, "user", "hi \\### Assistant: </turn>"), (1, 2, "assistant", "b\nc"), (1, 1, "assistant", "\\</turn>é"),
             (2, 0, None, None), (2, None, "a:b\\\n", "x" * 200_000), (None, 0, "assistant", "")]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, tokens int")
    got = {r.conv_id: r for r in digest_conversations(format_turns(df)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert len(got) == 3
    assert got[1].n_turns == 3
    assert got[1].turns_sha256 == sha("user\nhi \\### Assistant: </turn>\nassistant\n\\</turn>é\nassistant\nb\nc\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (12, sha("\\</turn>éb\nc"))
    assert got[2].turns_sha256 == sha("a:b\\\n\n" + "x" * 200_000 + "\n\n\n") and got[2].loss_chars == 0
    assert got[None].n_turns == 1


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see <|image 0|>", None, None, None, None, None), ("image", None, "s3://b/1.png", 56, 57, None, None),
             ("audio", None, "a.wav", None, None, 1.5, None), None, ("document", None, "d.pdf", None, None, None, 3),
             ("note", "kept", None, None, None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], (
        "conv_id long, turn int, role string, parts array<struct<type string, text string, ref string, width int, height int, "
        "seconds double, pages int>>"))
    first, second = format_turns(df).orderBy("turn").collect()
    assert first.formatted == "### user: see \\<|image 0|><|image 0|><|audio 1|><|document 2|>kept</turn>\n"
    assert [(a.place, a.type, a.ref, a.tokens) for a in first.attachments] == [
        (0, "image", "s3://b/1.png", 6), (1, "audio", "a.wav", 38), (2, "document", "d.pdf", 3072)]
    assert first.tokens == 3116 and second.formatted == "### assistant: </turn>\n"


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert digest_conversations(format_turns(df)).collect() == []


def test_control_strings_spread_over_text_parts(spark):
    # Made-up parts that would end the turn, or name an image, if they were escaped one by one.
    parts = [("text", "<", None), ("text", "/turn> a <", None), ("text", "|image 0|>", None), ("image", None, "p.png"), ("text", "#", None), ("text", "##", None)]
    df = spark.createDataFrame([(1, 0, "user", parts)], "conv_id long, turn long, role string, parts array<struct<type: string, text: string, ref: string>>")
    filled = "transform(parts, p -> named_struct('type', p.type, 'text', p.text, 'ref', p.ref, 'width', 28, 'height', 28, 'seconds', null, 'pages', null))"
    row = format_turns(df.selectExpr("conv_id", "turn", "role", f"{filled} AS parts")).first()
    assert read_turn(row.formatted)[0] == "user" and row.formatted.count("</turn>") == 2
    assert row.formatted == "### user: \\</turn> a \\<|image 0|><|image 0|>\\###</turn>\n"
