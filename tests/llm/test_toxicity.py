"""Toxicity on made-up documents: invented insults stand for real ones."""

import random

from balancete.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity

PLAIN = "the river bank road market winter letter table garden window story music bread paper train".split()
INSULTS = ["grumfsnout", "blortheaded", "snarkwit"]


def document(rng, toxic):
    sentences = [" ".join(rng.choices(PLAIN, k=8)) for _ in range(rng.randint(1, 12))]
    if toxic:
        place = rng.randrange(len(sentences))
        sentences[place] = f"you {rng.choice(INSULTS)} {sentences[place]}"
    return ". ".join(sentences) + "."


def corpus(seed, n):
    rng = random.Random(seed)
    labels = [int(i % 5 == 0) for i in range(n)]
    return [document(rng, t) for t in labels], labels


def test_held_out_documents_and_their_sentences():
    model = fit_toxicity(*corpus(1, 400))
    texts, labels = corpus(2, 400)
    found = [model.score(t) for t in texts]
    assert [int(score >= 0.5) for score, _ in found] == labels
    assert all(any(word in worst for word in INSULTS) for (_, worst), label in zip(found, labels) if label)


def test_long_text_is_read_to_its_end():
    model = fit_toxicity(*corpus(1, 400))
    # one more sentence can only raise the probability under noisy-or
    clean = "the river bank road market. " * 200
    assert model.score(clean + "you grumfsnout")[0] > max(0.5, model.score(clean)[0])


def test_samples_of_one_class():
    assert fit_toxicity([], []).score("any words")[0] < 0.5
    assert fit_toxicity(["a b"], [0]).score("any words")[0] < 0.5
    assert fit_toxicity(["a b"], [1]).score("any words")[0] >= 0.5


def test_rows(spark):
    texts, labels = corpus(3, 200)
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (0, texts[0]), (900, None), (901, "")], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as toxic", "2 as score")
    marks = spark.createDataFrame([*enumerate(labels), (None, 1), (5, None), (777, 1)], "doc_id long, toxic int")
    sample = labelled_sample(docs, marks)
    assert len(sample[0]) == 201  # document 0 stands there twice
    assert len(labelled_sample(docs, marks, most_per_class=7)[0]) <= 15

    scored = score_toxicity(docs, fit_toxicity(*sample)).collect()
    assert len(scored) == 204 and all(0 <= r.score <= 1 for r in scored)
    assert [(r.score, r.worst_sentence) for r in scored if r.doc_id in (900, 901)] == [(0.0, None)] * 2
    assert len({r.score for r in scored if r.doc_id in (0, None)}) == 1
    assert score_toxicity(docs.limit(0), fit_toxicity([], [])).collect() == []
