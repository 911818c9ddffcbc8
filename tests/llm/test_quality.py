"""Quality rules and the learned quality score."""

from __future__ import annotations

import textwrap

import numpy as np

from pitchlake.llm.quality_model import LineModel, fit, held_out, marginals, score_quality, text_features, train_quality_model
from pitchlake.llm.quality_rules import clean_documents, failed_rule, judge, kept_documents, repeated_words

PROSE = "The river rose again last night, and the lower fields are under water this morning. "


def test_repeated_words():
    for text in ("a b c d", "a a a a", "a b c x a b c", "a b a b a b", "a b", ""):
        words = text.encode().split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {p for k, w in enumerate(windows) if windows.count(w) > 1 for p in range(k, k + 3)}
        assert repeated_words(words) == len(covered)


def test_lines_that_fail():
    assert failed_rule("Home | News | Sport | Weather | Contact") == "navigation"
    assert failed_rule("Accept all cookies.") == "boilerplate"
    assert failed_rule("WIN!! MONEY!! NOW!!") == "punctuation"
    assert failed_rule("ha " * 20) == "boilerplate"
    assert failed_rule(PROSE) is None


def test_wrapped_sentences_stay():
    text = (
        "When the ferry from Kirkwall reached the island, Anna Berg and her two brothers stood on the pier with lamps. "
        "Nobody had told Captain Olsen that the harbour was closed for the winter, so he tied up beside the old store "
        "and asked for coffee. They talked until dawn about herring, engines and the price of rope."
    )
    for width in (40, 65, 72):
        wrapped = "\n".join(textwrap.wrap(text, width))
        clean, *_, lost, kept = judge(wrapped + "\n\n" + wrapped.replace("e", "a"))
        assert kept and lost == 0 and clean.startswith(wrapped)
        # Menus are still dropped, also right before and after the text.
        assert judge("home\nabout us\nNews\nOur Team\n" + wrapped + "\nContact\nImprint")[0] == wrapped


def test_counts_and_verdicts(table):
    # Made-up words, so that no three of them come twice.
    prose = "\n".join(" ".join(f"word{k}{n}" for n in range(15)) + "." for k in "abcd")
    menu = "Home | News | Sport | Weather | Contact\n"
    rows = [(1, prose), (2, menu + prose), (3, menu * 40 + prose), (4, "short"), (5, None), (6, ""), (7, "a\x1fb c d")]
    got = {r.doc_id: r for r in clean_documents(table(rows)).collect()}
    assert got[1].kept is True and got[1].text == prose and got[1].lost_words == 0
    assert got[2].kept is True and got[2].text == prose and got[2].lost_words == 9
    assert got[3].kept is False and got[3].n_dup_lines == 39 and got[3].n_symbols == 160
    assert got[4].base_failed and not got[4].kept and got[4].n_words == 1 and got[4].word_chars == 5
    assert got[5].text is None and got[5].n_words == 0 and not got[5].kept
    assert got[6].base_failed and got[7].n_words == 2
    kept = kept_documents(table(rows))
    assert {r.doc_id for r in kept.collect()} == {1, 2} and kept.columns == table(rows).columns
    assert clean_documents(table(rows).limit(0)).count() == 0


def test_marginals_equal_a_sum_over_all_labellings():
    draw = np.random.default_rng(5)
    counts, moves = np.array([3, 1, 4]), draw.normal(size=(2, 2))
    scores = draw.normal(size=8)
    got, expected = marginals(scores, counts, moves)
    pairs, begin = np.zeros((2, 2)), 0
    for n in counts:
        weights = np.zeros((n, 2))
        own = np.zeros((2, 2))
        for labels in np.ndindex(*[2] * n):
            w = np.exp(sum(scores[begin + k] for k in range(n) if labels[k]) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            for k, label in enumerate(labels):
                weights[k, label] += w
            for a, b in zip(labels, labels[1:]):
                own[a, b] += w
        assert np.allclose(got[begin : begin + n], weights[:, 1] / weights.sum(axis=1))
        pairs += own / weights[0].sum()
        begin += n
    assert np.allclose(expected, pairs)


def test_held_out_accuracy(spark, table):
    draw = np.random.default_rng(1)
    words = "river field morning water rose lower bank mill stone path".split()
    rows, labels = [], []
    for k in range(400):
        good = k % 3 > 0
        lines = [" ".join(draw.choice(words, 12)) for _ in range(4)]
        text = "\n".join(f"{line.capitalize()}." if good else line.upper().replace(" ", "!! ") for line in lines)
        rows.append((k, text))
        labels.append((k, int(good)))
    docs = table([*rows, (1000, None), (1001, "")])
    model = train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    out = {r.doc_id for r in docs.filter(held_out("doc_id")).collect()}
    assert len(out) > 40 and all((scores[k] >= 0.3) == bool(good) for k, good in labels if k in out)
    assert abs(scores[1000] - scores[1001]) < 1e-9 and 0 <= scores[1000] <= 1


def test_without_labels_scores_are_one_half(spark, table):
    model = train_quality_model(table([(1, "a")]), spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(table([(1, "a")]), model).first().score == 0.5


def test_fit_separates_lines():
    features, counts, _ = text_features(["A b c.", "X!! Y!!", "D e f.\nG h.", "Z!!\nW!!"])
    model = fit(features, counts, np.array([1, 0, 1, 0]))
    assert isinstance(model, LineModel) and (model.score(["Q r s.", "V!! U!!"]) > 0.5).tolist() == [True, False]
