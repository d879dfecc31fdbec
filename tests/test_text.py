from amity.operators import text as tx
from helpers import table


def test_vocabulary_and_bags(spark):
    docs = table(spark, "labeled_texts", [(1, "Red red red", 1.0), (2, "blue  red.", 0.0), (3, "  ", 0.0),
                                          (4, "a b\tc\nd", 1.0)])
    vocab = {r.term: r.term_index for r in tx.build_vocabulary(docs.filter("doc_id <= 2")).collect()}
    assert vocab == {"Red": 0, "blue": 1, "red": 2, "red.": 3}
    bags = {r.doc_id: list(r.term_indices) for r in tx.binary_bag_of_words(docs, tx.build_vocabulary(docs.filter("doc_id <= 2"))).collect()}
    assert bags[1] == [0, 2] and bags[2] == [1, 3] and bags[3] == [] and bags[4] == []
    full = {r.term for r in tx.build_vocabulary(docs).collect()}
    assert "a b" in full and "c" in full and "d" in full


def test_vocabulary_index_is_dense_across_partitions(spark):
    rows = [(i, " ".join(f"w{j:05d}" for j in range(i, i + 50)), 0.0) for i in range(0, 2000, 37)]
    docs = table(spark, "labeled_texts", rows).repartition(6)
    vocab = sorted((r.term_index, r.term) for r in tx.build_vocabulary(docs).collect())
    assert [i for i, _ in vocab] == list(range(len(vocab)))
    assert [t for _, t in vocab] == sorted(t for _, t in vocab)


def test_vectors(spark):
    bags = spark.createDataFrame([(1, 1.0, [0, 2])], "doc_id bigint, label double, term_indices array<int>")
    v = tx.term_set_vectors(bags, 4).first().features
    assert v.size == 4 and list(v.indices) == [0, 2] and list(v.values) == [1.0, 1.0]
