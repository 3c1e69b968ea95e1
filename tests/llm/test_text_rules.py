"""Line rules and repeated lines against brute force on made-up texts."""

import random
import re
from collections import Counter

import pytest

from basketry.llm.line_rules import clean_documents, judge_lines
from basketry.llm.repeated_lines import deduplicated_documents, repeated_runs, without_repeated_lines

PROSE = " ".join(f"This is sentence number {i} about topic{i} and matter{i * 7}." for i in range(9))


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    spoken = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(spoken) - len(set(spoken)), len(covered)


def test_counts_equal_brute_force(docs):
    random.seed(3)
    texts = [None, "", " \n\t ", "one", "a b c", "a a a a", "a b c a b c", "é|ü x # \r\n\x0b y"]
    texts += [" ".join(random.choice(["a", "b", "c\n", "ü", "#|"]) for _ in range(random.randint(1, 60))) for _ in range(80)]
    texts += ["w x y z " * 5000, texts[-1]]
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in judge_lines(docs(texts)).collect():
        assert tuple(row.quality[f] for f in fields) == counts(texts[row.doc_id])


def test_poor_lines_go_and_clean_documents_stay(docs):
    menu = "Home | News | Sport | Weather | Contact | About"
    texts = [PROSE, PROSE + "\n" + menu, "\n".join([menu] * 9 + [PROSE]), PROSE + "\nAll rights reserved.", None, ""]
    kept = {r.doc_id: r.text for r in clean_documents(docs(texts)).collect()}
    assert kept == {0: PROSE, 1: PROSE, 3: PROSE}
    assert clean_documents(docs([])).count() == 0


def brute_runs(texts, min_words):
    """Lines covered by a stretch of any length that occurs earlier and has enough words."""
    lines = [[x for x in (t or "").split("\n") if x.strip()] for t in texts]
    gone = set()
    for length in range(1, max(map(len, lines), default=0) + 1):
        seen = set()
        for d, own in enumerate(lines):
            for i in range(len(own) - length + 1):
                stretch = tuple(own[i : i + length])
                if stretch in seen and len(re.findall(r"[^ \t-\r]+", "\n".join(stretch))) >= min_words:
                    gone |= {(d, i + k) for k in range(length)}
                seen.add(stretch)
    return gone


@pytest.mark.parametrize("min_words", [5, 1, 8])
def test_repeated_runs_equal_brute_force(docs, min_words):
    random.seed(5)
    pool = ["Yes.", "No no.", "two\twords", "a    b", "six\twords\twith\ttabs\tbetween\tthem", "One two three four five.", "A line of six words here.", "Short one.", ""]
    texts = ["\n".join(random.choice(pool) for _ in range(random.randint(0, 12))) for _ in range(25)]
    texts += [PROSE + "\n" + texts[3], PROSE, PROSE, None]
    runs = repeated_runs(docs(texts), min_words).collect()
    got = {(r.doc_id, i) for r in runs for i in range(r.first_line, r.last_line + 1)}
    assert got == brute_runs(texts, min_words)
    assert all(r.copy_of <= r.doc_id for r in runs)


def test_first_copy_stays_and_copied_documents_go(docs):
    texts = [PROSE, "New words stand here now.\n" + PROSE, PROSE, "", None]
    cut = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_lines(docs(texts)).collect()}
    assert cut == {0: (PROSE, 0), 1: ("New words stand here now.", 1), 2: ("", 1), 3: ("", 0), 4: (None, 0)}
    assert {r.doc_id for r in deduplicated_documents(docs(texts)).collect()} == {0, 1, 3, 4}
    assert without_repeated_lines(docs([])).count() == 0


def test_blank_lines_outside_a_run_stay(docs):
    menu = "Home page\nAbout\n\nus Contact"
    texts = [menu, "First.\n\nSecond.\n\n" + menu + "\n\n\tThird.\n", menu + "\n\n"]
    cut = {r.doc_id: r.text for r in without_repeated_lines(docs(texts)).collect()}
    assert cut == {0: menu, 1: "First.\n\nSecond.\n\n\n\tThird.\n", 2: "\n"}
    assert {r.doc_id for r in deduplicated_documents(docs(texts)).collect()} == {0, 1}
