import pandas as pd
import pytest

from nudgeflow.llm import words


@pytest.mark.parametrize("texts", [[], [None], ["", None, "a" * 9, "bb", None, "c" * 40, "", "dd", "e"], ["x" * 99]])
def test_every_text_is_judged_whole_and_in_order(texts, monkeypatch):
    monkeypatch.setattr(words, "BLOCK_CHARS", 10)
    sizes = []

    def judge(part):
        sizes.append(sum(len(t or "") for t in part) - max((len(t or "") for t in part), default=0))
        return pd.DataFrame({"text": list(part), "length": [len(t or "") for t in part]})

    got = words.in_slices(judge)(pd.Series(texts, dtype=object, index=range(5, 5 + len(texts))))
    assert got["text"].tolist() == texts
    assert got["length"].tolist() == [len(t or "") for t in texts]
    assert max(sizes) <= 10
