import random
import re
from collections import Counter

from linesmith.llm.quality_lines import cleaned_documents, with_line_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_equal_plain_python(spark, odd_docs):
    rng = random.Random(5)
    parts = ["a", "b", "é漢", "\n", " ", "\t", "#", "<b>", "a b c d e f g h", "\r\n", "\x0b"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_docs.select("text"))
    rows = with_line_quality(docs.withColumnRenamed("text", "body"), text_column="body", prefix="").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.body), r.body


def test_lines_are_removed_and_documents_judged(spark, odd_docs, no_docs):
    good = ["The ferry leaves the old harbour at nine and comes back before the evening tide.", "Nobody on board minds the rain, for the cabin is dry and warm."]
    rows = [
        (1, "\n".join(good)),
        (2, "\n".join(["Home", good[0], "READ THE WHOLE STORY RIGHT NOW", "All rights reserved.", good[1], "a | b | c | d"])),
        (3, "\n".join([good[0], "BUY THIS BOAT AND THEN ANOTHER BOAT " * 20])),
        (4, good[0]),
    ]
    got = {r.doc_id: r.text for r in cleaned_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "\n".join(good), 2: "\n".join(good)}
    assert cleaned_documents(odd_docs).columns == odd_docs.columns
    assert {r.doc_id for r in cleaned_documents(odd_docs).collect()} == {7}
    assert cleaned_documents(no_docs).count() == 0


def test_other_scripts_are_kept(spark):
    # Made-up texts of more than 20 words, each on one long line.
    thai = "เรือ ข้ามฟาก ออก จาก ท่าเรือ เก่า ตอน เก้า โมง และ กลับ มา ก่อน น้ำขึ้น ใน ตอน เย็น ผู้โดยสาร ทุก คน ชอบ ห้อง ที่ แห้ง และ อบอุ่น"
    hindi = "नाव पुराने बंदरगाह से नौ बजे निकलती है और शाम के ज्वार से पहले लौट आती है। बारिश से किसी को परेशानी नहीं होती क्योंकि केबिन गर्म है।"
    arabic = "تغادر العبارة الميناء القديم في الساعة التاسعة وتعود قبل مد المساء، ولا يهتم أحد على متنها بالمطر لأن المقصورة جافة ودافئة، فهل تأتي معنا غدا؟"
    rng = random.Random(6)
    shuffled = lambda text: " ".join(rng.sample(text.split(), len(text.split())))
    rows = [(i, " ".join(shuffled(t) for _ in range(8))) for i, t in enumerate([thai, hindi, arabic])]
    docs = spark.createDataFrame([*rows, (3, " ".join(f"word{k} menu" for k in range(60)))], "doc_id long, text string")
    assert {r.doc_id for r in cleaned_documents(docs).collect()} == {0, 1, 2}


def test_filters_on_the_verdict_stay_above_it(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 300), i -> concat('w', i * id))) || '.' AS text")
    found = with_line_quality(docs, prefix="")
    for condition in ("kept", "NOT base_failed", "n_repeat_words = 0"):
        assert found.where(condition).count() == 199
