"""Preference pairs on made-up chat turns."""

from vizframe.llm.preferences import preference_pairs

COLUMNS = "conv_id long, turn int, role string, text string"


def test_common_turns_are_the_prompt(spark):
    # All turns are made up for this test.
    begin = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi")]
    chosen = spark.createDataFrame([*begin, (1, 2, "assistant", "Hello!"), (2, 0, "user", None), (3, 0, "user", "Only")],
                                   COLUMNS)
    rejected = spark.createDataFrame(
        [(1, 3, "user", "Why?"), (1, 2, "assistant", "No."), *begin, (1, 4, "assistant", "So."), (2, 0, "user", None)],
        COLUMNS)
    rows = {r.conv_id: r for r in preference_pairs(chosen, rejected).collect()}
    one = rows[1]
    assert (one.prompt_turns, one.prompt) == (2, "<|system|>\nBe kind.\n<|user|>\nHi\n")
    assert one.chosen == "<|assistant|>\nHello!\n"
    assert [one.chosen[a:b] for a, b in one.chosen_spans] == ["Hello!\n"]
    assert [one.rejected[a:b] for a, b in one.rejected_spans] == ["No.\n", "So.\n"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("<|user|>\n\n", "", "")
    assert (rows[3].prompt, rows[3].chosen, rows[3].rejected) == ("", "<|user|>\nOnly\n", "")
    assert preference_pairs(chosen.where("false"), rejected.where("false")).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    # All turns are made up for this test.
    chosen = spark.createDataFrame([(None, 0, "user", "Hi"), (None, 1, "assistant", "Hello!"), (1, 0, "user", "Yes")], COLUMNS)
    rejected = spark.createDataFrame([(None, 1, "assistant", "No."), (1, 0, "user", "Yes")], COLUMNS)
    rows = preference_pairs(chosen, rejected).where("conv_id is null").collect()
    assert sorted((r.prompt, r.chosen, r.rejected) for r in rows) == [
        ("", "", "<|assistant|>\nNo.\n"), ("", "<|assistant|>\nHello!\n", ""), ("", "<|user|>\nHi\n", "")]
