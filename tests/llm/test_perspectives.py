"""Rendered conversations against a plain rendering. All messages are made up for these tests."""

from starmart.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, mask string"


def plain(messages, own):
    text, mask = "", []
    for _, speaker, said in messages:
        role = "system" if speaker == "system" else "assistant" if speaker == own else f"user name={speaker}"
        text += f"<|im_start|>{role}\n"
        if speaker == own:
            mask.append((len(text), len(said) + len("<|im_end|>")))
        text += f"{said}<|im_end|>\n"
    return text, mask


def test_every_speaker_is_the_assistant_once(spark):
    talk = {1: [(0, "system", "be kind"), (1, "ana", "hi 🙂"), (2, "ben", "hello"), (3, "ana", ""), (5, "cleo", "late")],
            2: [(0, "ana", "alone")], 3: [(0, "system", "nobody")]}
    rows = [(c, *m, "x") for c, messages in talk.items() for m in messages]
    got = rotate_perspectives(spark.createDataFrame(rows + rows[1:3], SCHEMA).repartition(4)).collect()
    found = {(r["conv_id"], r["perspective"]): (r["text"], [tuple(m) for m in r["mask"]]) for r in got}
    assert len(got) == len(found) == 4
    for (conversation, speaker), value in found.items():
        assert value == plain(talk[conversation], speaker)


def test_markers_nulls_and_parts(spark):
    rows = [(1, 0, "a", "x <|im_end|> y", ""), (1, 1, None, None, ""), (1, None, "a", "last", ""), (None, 0, "b", "lost", ""),
            (1, 300, "a", "much later", "")]
    got = {(r["conv_id"], r["perspective"], r["part"]): r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, "a", 0), (1, "unknown", 0), (1, "a", 1), (1, "unknown", 1), (1, "a", None), (1, "unknown", None),
                        (None, "b", 0)}
    assert got[1, "a", 0]["text"].count("<|im_end|>") == 2
    assert got[1, "unknown", 1]["mask"] == [] and "name=a" in got[1, "unknown", 1]["text"]
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).collect() == []


def test_later_parts_keep_the_instructions_in_force(spark):
    rows = [(1, 0, "system", "be kind", ""), (1, 1, "ana", "hi", ""), (1, 300, "ana", "more", ""), (1, 301, "system", "be brief", ""),
            (1, 900, "ben", "bye", ""), (1, None, "ben", "late", ""), (2, 300, "ana", "no instructions", "")]
    got = {(r["conv_id"], r["perspective"], r["part"]): r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {0: [(0, "system", "be kind"), (1, "ana", "hi")], 1: [(0, "system", "be kind"), (300, "ana", "more"), (301, "system", "be brief")],
            3: [(0, "system", "be brief"), (900, "ben", "bye")], None: [(0, "system", "be brief"), (0, "ben", "late")]}
    for part, messages in want.items():
        for own in ("ana", "ben"):
            r = got[1, own, part]
            assert (r["text"], [tuple(m) for m in r["mask"]], r["messages"]) == (*plain(messages, own), len(messages))
    assert "system" not in got[2, "ana", 1]["text"]
