"""Decoding adviser replies. The replies below are made up for the tests."""

import pytest

from chargeflow.functions.replies import coerce_delta


def test_fenced_object_is_found(decode_reply):
    text = 'Sure:\n```json\n{"regime": "surge", "rationale": "busy"}\n```\nthanks'
    out = decode_reply(text, "pricing")
    assert out["ok"] and out["regime"] == "surge" and out["rationale"] == "busy"


def test_plain_fence_and_prose_wrapping(decode_reply):
    assert decode_reply('```\n{"regime": "neutral"}\n```', "pricing")["regime"] == "neutral"
    assert decode_reply('Here is my view. {"regime": "discount"} Hope it helps.', "pricing")["ok"]


@pytest.mark.parametrize("text", [
    "{'a': 1}",                       # single quotes
    '{"a": 1} x {"b": 2}',            # a second object after the first
    '{"delta_epsilon": 0.01, "delta_alpha": ',  # cut off
    "not json at all",
    '[1, 2]',
    '{"a": NaN}',
])
def test_lenient_or_broken_text_gives_no_advice(decode_reply, text):
    assert not decode_reply(text, "tuning")["ok"]


def test_null_reply_and_missing_label(decode_reply):
    assert not decode_reply(None, "pricing")["ok"]
    out = decode_reply('{"rationale": "x"}', "pricing")
    assert out["ok"] and not out["has_regime"] and out["regime"] is None


def test_later_duplicate_keys_win(decode_reply):
    assert decode_reply('{"regime": "surge", "regime": "discount"}', "pricing")["regime"] == "discount"


@pytest.mark.parametrize("value,expected", [("0.2", 0.2), ([0.01], 0.01), (None, 0.0), (" -0.5 ", -0.5), (3, 3.0)])
def test_delta_coercion(value, expected):
    assert coerce_delta(value) == pytest.approx(expected)


@pytest.mark.parametrize("value", ["abc", "about 0.07", [], True, {"x": 1}, ["x"]])
def test_delta_coercion_failures(value):
    with pytest.raises(ValueError):
        coerce_delta(value)


def test_tuning_reply_with_bad_delta_voids_the_proposal(decode_reply):
    out = decode_reply('{"delta_epsilon": "abc", "delta_alpha": 0.02, "delta_beta": 0.0}', "tuning")
    assert out["ok"] and not out["deltas_ok"] and out["delta_alpha"] is None
    good = decode_reply('{"delta_epsilon": "0.2", "delta_alpha": [0.01]}', "tuning")
    assert good["deltas_ok"] and (good["delta_epsilon"], good["delta_alpha"], good["delta_beta"]) == (0.2, 0.01, 0.0)
    assert not decode_reply('{"regime": "surge"}', "pricing")["deltas_ok"]


def test_fence_forms(decode_reply):
    assert decode_reply('```\n{"a": 1}\n```\n```json\n{"regime": "surge"}\n```', "pricing")["regime"] == "surge"
    assert decode_reply('```json {"regime": "surge"}', "pricing")["regime"] == "surge"
    assert not decode_reply("```json```", "pricing")["ok"]


def test_half_a_surrogate_pair_and_huge_numbers_end_no_job(decode_reply):
    assert decode_reply('{"rationale": "busy \\ud83d"}', "pricing")["rationale"] == "busy ?"
    huge = decode_reply('{"delta_epsilon": ' + "9" * 5000 + "}", "tuning")
    assert huge["ok"] and not huge["deltas_ok"]
