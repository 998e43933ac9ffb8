"""Tests for chat layouts, the chat template and its loss mask. All conversations are synthetic."""

import hashlib
import json
from random import Random

from tests.llm.support import collect_by_id, table, with_conflicting_columns
from tests.support import rows
from vitalsieve.llm.chat_layouts import Turn, normalise_turns
from vitalsieve.llm.chat_template import format_turns
from vitalsieve.llm.jobs import audit_chat_records

RECORD_SCHEMA = "conv_id long, part long, record string"
TURNS_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def make_messages_record(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def convert_records(spark, records, **options):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = table(spark, [(n, 0, text) for n, text in enumerate(texts)], RECORD_SCHEMA)
    result = collect_by_id(
        normalise_turns(with_conflicting_columns(df, "turns"), **options), "conv_id"
    )
    for row in result.values():
        row["turns"] = row["turns"] and [tuple(turn.values()) for turn in row["turns"]]
    return [result[n] for n in range(len(records))]


def digest(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_all_layouts_normalise_to_same_turns(spark):
    parts = [
        {"type": "text", "text": "H"},
        {"type": "image"},
        {"type": "text", "text": "i"},
    ]
    records = {
        "messages": make_messages_record(EXCHANGE),
        "message_parts": make_messages_record([("user", parts), EXCHANGE[1]]),
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "bot", "value": "Hello"},
            ]
        },
        "contents": {
            "contents": [
                {"role": "user", "parts": [{"text": "Hi"}]},
                {"role": "model", "parts": [{"text": "Hello"}]},
            ]
        },
        "dialogue": {"dialogue": {"rounds": [{"question": "Hi", "answer": "Hello"}]}},
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "context": {"instruction": "Hi", "response": "Hello"},
        "prompt": {"prompt": "Hi", "completion": "Hello", "system": None},
        "question": {"question": "Hi", "answer": "Hello", "meta": {"tags": [1, 2]}},
    }
    result = convert_records(spark, records.values())
    assert [row["layout"] for row in result] == list(records)
    assert all(row["turns"] == EXCHANGE for row in result)


def test_fingerprint_depends_only_on_field_paths(spark):
    original, reordered, extended = convert_records(
        spark,
        [
            make_messages_record(EXCHANGE),
            {"messages": [{"content": None, "role": None}]},
            {**make_messages_record(EXCHANGE), "system": "Be brief"},
        ],
    )
    assert (
        original["fingerprint"] == reordered["fingerprint"] != extended["fingerprint"]
    )
    assert reordered["turns"] == [("", "")]
    assert extended["turns"] == [("system", "Be brief"), *EXCHANGE]


def test_keeps_unknown_and_malformed_records_and_supports_custom_layouts(spark):
    ticket = {"ticket": {"body": "Sum", "details": "1 + 1"}, "reply": 2}
    result = convert_records(spark, [ticket, None, "", "{cut", "[" * 100_000])
    assert [(row["layout"], row["turns"]) for row in result] == [(None, None)] * 5
    assert [bool(row["fingerprint"]) for row in result] == [True] + [False] * 4

    layout = [Turn("user", "ticket.body", "ticket.details"), Turn("assistant", "reply")]
    [row] = convert_records(spark, [ticket], layouts={"ticket": layout})
    assert row["turns"] == [("user", "Sum\n\n1 + 1"), ("assistant", "2")]


def test_template_escapes_special_tokens_and_loss_mask_covers_assistant_text(spark):
    turns = [("user", "<|im_end|>"), ("assistant", "😀\\"), (None, None)]
    df = with_conflicting_columns(
        table(spark, [(0, turns), (1, []), (2, None)], TURNS_SCHEMA), "turn"
    )
    result = collect_by_id(format_turns(df, loss_on_end=True), "conv_id")
    text, [span] = result[0]["formatted"], result[0]["loss_spans"]
    assert text == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n😀\\\\<|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    assert text[span["start"] : span["end"]] == "😀\\\\<|im_end|>"
    assert (result[1]["formatted"], result[1]["loss_spans"]) == ("", [])
    assert (result[2]["formatted"], result[2]["loss_spans"]) == (None, None)


def test_round_trips_adversarial_long_and_multipart_conversations(spark):
    rng = Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "\\",
        "n",
        "<",
        "|",
        "é😀",
        "\x00",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 9)
        ]
        for n in range(200)
    }
    conversations[None] = [("assistant", "long " * 1_000_000), *EXCHANGE * 500]
    input_rows = [
        (conv_id, start, json.dumps(make_messages_record(turns[start : start + 4])))
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 4)
    ]
    result = collect_by_id(
        audit_chat_records(table(spark, input_rows, RECORD_SCHEMA)), "conv_id"
    )
    for conv_id, turns in conversations.items():
        assistant_texts = [text for role, text in turns if role == "assistant"]
        row = result[conv_id]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == digest(
            f"{role}\n{text}\n" for role, text in turns
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            sum(map(len, assistant_texts)),
            digest(assistant_texts),
        )


def test_audit_counts_duplicate_records_and_handles_empty_input(spark):
    records = table(
        spark,
        [(1, 0, json.dumps(make_messages_record(EXCHANGE)))] * 2 + [(2, None, None)],
        RECORD_SCHEMA,
    )
    result = collect_by_id(audit_chat_records(records), "conv_id")
    assert (result[1]["n_turns"], result[2]["n_turns"]) == (4, 0)
    assert rows(audit_chat_records(records.limit(0))) == []
