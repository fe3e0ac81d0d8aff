import os

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])

LONG = "word " * 30_000
#: Texts invented for the tests, odd ones among them.
TEXTS = [
    None, "", " \n\t ", "one", "One two", "a b c d e", "A B C D E", "a b c d e f", "\n\n", "x\x0by\x0cz", "no\u00a0break  here",
    LONG, LONG + "end", "line one\nline one\nline one \n\n\nline two", "# * $ % & | < > #hash", "日本語 テスト 😀 é", "ß" * 70,
    "Released under the MIT License.", "mit license mit license; the GNU General Public License", "general public", "Apache\nLicense 2",
    "zero\x00byte", "▁ meta  ▁▁ sign", "trailing blank ", " leading", "tab\tand\r\nreturn",
]


@pytest.fixture(scope="session")
def odd_rows():
    """(id, text): the odd texts, repeated rows, repeated ids, a null id and near copies."""
    base = [f"w{i * 7 % 61} v{i * i % 53}" for i in range(60)]
    near = []
    for k in range(14):
        words = list(base)
        for j in range(k // 2):
            words[(9 * k + 7 * j) % 60] = f"new{k} {j}"
        near.append(" ".join(words[: 60 - k % 4]))
    rows = list(enumerate(TEXTS)) + [(100 + i, t) for i, t in enumerate(near)]
    return [*rows, (3, "one"), (3, "another text for a known id"), (None, "a text without an id"), (104, near[4]), (200, near[9].upper())]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with further columns, some named like results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in odd_rows], "doc_id long, text string, score string, set_key int").repartition(3)
