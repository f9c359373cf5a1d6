"""Folding of event logs and the reversible transcript.  All chat turns here are made up."""

import random
from hashlib import sha256

from kettlebell.llm import chat_events, queries

EVENTS = "conv_id long, turn int, seq int, kind string, role string, text string"
MESSAGES = "conv_id long, turn long, role string, text string"


def folded(spark, events):
    rows = chat_events.fold_events(spark.createDataFrame(events, EVENTS)).collect()
    return {(r.conv_id, r.turn): (r.role, r.text) for r in rows}


def test_deltas_edits_and_regenerations_fold_into_final_texts(spark):
    events = [
        (1, 0, 1, "message", "user", "Hi"),
        (1, 1, 2, "delta", "assistant", "Hel"),
        (1, 1, 3, "delta", None, "lo"),
        (1, 1, 4, "delta", None, None),
        (2, 0, 1, None, "user", "first"),
        (2, 1, 2, "message", "assistant", "voided by the edit"),
        (2, 0, 3, "edit", "user", "second"),
        (2, 1, 4, "message", "assistant", "answer"),
        (3, 0, 1, "delta", "assistant", "old"),
        (3, 0, 2, "regenerate", "assistant", None),
        (3, 0, 3, "delta", "assistant", "new"),
        (4, 0, 1, "surprise", None, "no role"),
    ]
    expected = {
        (1, 0): ("user", "Hi"),
        (1, 1): ("assistant", "Hello"),
        (2, 0): ("user", "second"),
        (2, 1): ("assistant", "answer"),
        (3, 0): ("assistant", "new"),
        (4, 0): (None, "no role"),
    }
    assert folded(spark, events) == expected
    assert folded(spark, events[::-1]) == expected
    assert folded(spark, []) == {}


def test_edits_in_a_long_conversation(spark, monkeypatch):
    """Every message of the made-up log counts unless an earlier one changed after it."""
    monkeypatch.setattr(chat_events, "BLOCK_TURNS", 3)
    order = random.Random(14)
    seqs = order.sample(range(1000), 120)
    events = [(1, order.randrange(40), s, order.choice(["message", "message", "message", "edit"]), "user", str(s)) for s in seqs]
    events += [(1, None, 2000, "edit", "user", "no turn"), (1, 0, None, "message", "user", "no order"), (None, 0, 1, "message", "user", "no conversation")]
    expected = {}
    for conv, turn, seq, *_, text in sorted(events[:120], key=lambda e: e[2]):
        if not any(e[3] == "edit" and e[1] < turn and e[2] > seq for e in events[:120]):
            expected[conv, turn] = ("user", text)
    expected |= {(1, None): ("user", "no turn"), (None, 0): ("user", "no conversation")}
    expected.setdefault((1, 0), ("user", "no order"))
    assert folded(spark, events) == expected


def test_control_strings_survive_the_template(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>", "\\<|text|>", "[\\\\INST]<s>", "", None, "é\n<|turn|>user<|text|>"]
    rows = [(1, i, "assistant" if i % 2 else "<|end|>", t) for i, t in enumerate(texts)]
    for r in chat_events.render(spark.createDataFrame(rows, MESSAGES)).collect():
        assert list(chat_events.read_back(r.formatted)) == [(r.role, r.text or "")]
        covered = chat_events.unescape(r.formatted[r.loss_start : r.loss_stop])
        assert covered == ((r.text or "") if r.role == "assistant" else "")


def test_digests_equal_those_of_the_input(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", f"text {c} {t} <s>") for c in range(5) for t in range(c + 1)]
    rows += [(9, 0, "user", None), (9, 1, None, "no role"), (9, 1, None, "no role")]
    got = {r.conv_id: r for r in queries.conversation_digests(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
