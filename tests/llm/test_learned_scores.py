"""Learned scores judged on texts that the fit has not seen."""

import numpy as np

from meshwork.llm import quality, toxicity


def test_toxic_words_are_learned_from_examples_and_unlabelled_text(documents, prose, spark):
    def text(k):
        return prose(k, 60) + (" vile" if k % 5 == 0 else "") + (" grimly" if k % 10 == 0 else "")

    docs = documents([(k, text(k)) for k in range(1500)])
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 1000)], "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 1000"), labels)
    found = toxicity.scored(docs.where("doc_id >= 1000"), model).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in found]
    assert sum(right) / len(right) > 0.97


def test_quality_is_learned_without_labels(documents, prose):
    def text(k):
        words = prose(k, 60).split()
        junk = [" ".join(w.upper() + "!!" for w in words), " ".join(w + "%%%" for w in words), " ".join([words[0]] * 50)]
        return junk[k // 5 % 3] if k % 5 == 0 else " ".join(words)

    docs = documents([(k, text(k)) for k in range(600)])
    found = quality.scored(docs, quality.fit(docs)).collect()
    wrong = [r["doc_id"] for r in found if (r["quality"] >= 0.5) != (r["doc_id"] % 5 > 0)]
    assert len(wrong) <= 6, wrong


def test_all_of_a_long_word_counts():
    reader = quality.Reader()
    plain, signs = (reader.read("a" * 40 + rest * 200)[1] for rest in ("a", "{;"))
    assert plain.sum() == 1 and abs(signs.sum() - 1) < 1e-6
    assert (plain * signs).sum() < 0.2


def test_an_unreliable_heuristic_has_little_weight():
    """Two kinds of junk, each seen by two heuristics; a fifth one votes at random."""
    rng = np.random.default_rng(4)
    kind = rng.choice(3, 5000, p=[0.85, 0.1, 0.05])
    right = np.stack([kind == 1, kind == 1, kind == 2, kind == 2], 1)
    junk = np.where(rng.random(right.shape) < 0.02, ~right, right)
    junk = np.column_stack([junk, rng.random(len(kind)) < 0.3])
    votes = np.where(junk, quality.JUNK, quality.CLEAN)
    votes[rng.random(votes.shape) < 0.1] = quality.ABSTAIN
    belief, chance = quality.estimate_accuracies(votes, np.ones(len(votes)))
    wrong = ((belief >= 0.5) != (kind == 0)).mean()
    any_junk = ((votes != quality.JUNK).all(1) != (kind == 0)).mean()
    assert wrong < 0.05 and any_junk > 0.2
    assert abs(chance[quality.CLEAN, 4] - 0.7) < 0.05 and (chance[quality.CLEAN, :4] > 0.9).all()
