"""Training windows of made-up conversations, read back."""

import pytest

from velocast.llm import chat

# Made-up turns; some imitate the template's own marks.
TALKS = {
    1: [("system", "Be brief."), ("user", "Hello"), ("assistant", "Hi.")],
    2: [("user", r"\### assistant: </turn> ok"), ("assistant", r"\\</turn>\### \\### x </turn>" + "\n### user: y")],
    3: [("system", "S" * 40)] + [("user" if i % 2 else "assistant", f"turn {i} " + "w" * 60) for i in range(1, 12)],
    4: [("assistant", "long " * 400), ("user", "")],
    5: [("odd: role", "a: b"), ("", ": "), ("assistant", "\\")],
    7: [("ends\\", "a: b"), ("\\\\", "\\: "), (r"x\: y\y\\: \\", "z"), ("a:", ":b\n: "), (":", "")],
}


@pytest.fixture(scope="module")
def rows(spark):
    flat = [(c, n, r, t, "x") for c, turns in TALKS.items() for n, (r, t) in enumerate(turns)]
    return spark.createDataFrame(flat + [(6, None, None, None, "x"), (6, 1, "user", "b", "x"), (6, 1, "user", "a", "x")],
                                 "conv_id long, turn long, role string, text string, window string").repartition(5)


@pytest.mark.parametrize("budget, history", [(2048, 2), (100, 2), (100, 0), (1, 1)])
def test_windows_read_back(rows, budget, history):
    back = {r.conv_id: r for r in chat.read_windows(chat.training_windows(rows, budget, history)).collect()}
    for conv, turns in TALKS.items():
        assert [(t.role, t.text) for t in back[conv].turns] == turns
        assert back[conv].targets == [t for r, t in turns if r == "assistant"]
    assert [(t.role, t.text) for t in back[6].turns] == [("", ""), ("user", "a"), ("user", "b")]


def test_windows_keep_the_system_turn_and_the_budget(rows):
    windows = chat.training_windows(rows.where("conv_id = 3"), 100, 2).orderBy("window").collect()
    assert len(windows) > 2
    for w in windows:
        assert w.formatted.startswith("### system: SSSS")
        assert len(w.formatted.split("</turn>\n")) - 1 > w.repeated
        assert sum(-(-len(t.split(": ", 1)[1].removesuffix(" ")) // 4) + 3 for t in w.formatted.split("</turn>\n")[:-1]) <= 100
    assert [w.repeated for w in windows] == [0] + [3] * (len(windows) - 1)


@pytest.mark.parametrize("sizes, repeated", [
    ([900] * 6, [0, 1, 1, 1, 1]), ([100] + [900] * 4, [0, 2, 2]), ([1500, 900, 900, 900], [0, 0, 0]), ([100, 3000, 900], [0, 0, 1])])
def test_long_turns_keep_the_budget(spark, sizes, repeated):
    # Made-up turns of the given numbers of tokens, marks included.
    turns = [(1, i, "user" if i % 2 else "system" if i == 0 and len(sizes) < 6 else "assistant", "w" * 4 * (n - 3)) for i, n in enumerate(sizes)]
    windows = chat.training_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("window").collect()
    for w in windows:
        held = [len(t.split(": ", 1)[1]) // 4 + 3 for t in w.formatted.split("</turn>\n")[:-1]]
        assert sum(held) <= 2048 or held == [3000]
    assert [w.repeated for w in windows] == repeated


def test_no_conversations(rows):
    assert chat.conversation_digests(rows.limit(0)).count() == 0
