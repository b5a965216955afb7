import re
import unicodedata
from datetime import datetime
from ipaddress import IPv4Address

import pytest

from accesslens.llm.pseudonyms import PII_KINDS, pseudonymize
from tests.llm.support import edge_case_texts, prose, table
from tests.support import explain_plan

# All personal data and keys in this file are synthetic test data.
KEY = "made-up key"
VALUES = {
    "email": ["ann.lee7@mail.example.com", "Ñuño+ß@example.org", "иван.山田@пример.рф"],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "card": [
        "4111111111111111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "9807915762804491",
    ],
    "ipv4": ["192.0.2.55", "203.113.10.255"],
    "ipv6": ["2001:db8:85a3::8A2E:370:7334", "2001:db8:0:0:1:0:0:1"],
    "ssn": ["123-45-6789", "899-99-9999"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1900-01-01", "2099-12-31"],
    "phone": ["+1 (017) 555-7713", "017-555-7713", "+44 20 7946 0958"],
}
VALUES["iban"].append("FR14 2004 1010 0505 0001 3M02 606")
VALUES["card"] += ["2024 4111 1111 1111 1111", "4111 1111 1111 1111 2024"]
VALUES["date"] += ["29/02/1984", "1/2/1984", "25.9.1984"]
VALUES["phone"].append("020 7946 0958")
ALL = [value for values in VALUES.values() for value in values]


def pseudonymize_texts(spark, texts, key=KEY, inverse=False) -> list[str]:
    rows = pseudonymize(table(spark, enumerate(texts)), key, inverse).collect()
    return [row.text for row in sorted(rows)]


def shape(text: str) -> list[str]:
    return [unicodedata.category(char) if char.isalnum() else char for char in text]


def luhn(text: str) -> int:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


@pytest.fixture(scope="module")
def pseudonym(spark):
    return dict(zip(ALL, pseudonymize_texts(spark, ALL)))


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonym):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonym.items()
    )
    assert [luhn(pseudonym[card]) for card in VALUES["card"]] == list(
        map(luhn, VALUES["card"])
    )
    for iban in (pseudonym[value].replace(" ", "") for value in VALUES["iban"]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(IPv4Address(pseudonym[address]) for address in VALUES["ipv4"])
    assert pseudonym["+44 20 7946 0958"].startswith("+44")
    assert pseudonym["ann.lee7@mail.example.com"].endswith(".com")


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonym[d], f)
                for d, f in zip(VALUES["date"], formats)
            }
        )
        == 1
    )
    assert (
        pseudonym["4111-1111-1111-1111"].replace("-", "")
        == pseudonym["4111111111111111"]
    )
    assert pseudonym["+1 (017) 555-7713"][-8:] == pseudonym["017-555-7713"][-8:]
    card = pseudonym["4111-1111-1111-1111"].replace("-", " ")
    assert [pseudonym[value] for value in VALUES["card"][-2:]] == [
        f"2024 {card}",
        f"{card} 2024",
    ]
    assert pseudonym["29/02/1984"] == pseudonym["29.02.1984"].replace(".", "/")
    assert pseudonym["020 7946 0958"] == pseudonym["+44 20 7946 0958"].replace(
        "+44 ", "0"
    )


def test_detects_and_counts_pii_at_any_position(spark, pseudonym):
    templates = ["{}", "see ({}).", "é {}%%% and\n{}", prose(1, 20_000) + " {}!!"]
    texts = [template.replace("{}", ", ".join(ALL)) for template in templates]
    rows = sorted(pseudonymize(table(spark, enumerate(texts)), KEY).collect())
    expected = [
        template.replace("{}", ", ".join(pseudonym.values())) for template in templates
    ]
    assert [row.text for row in rows] == expected
    assert {kind: rows[2][f"n_{kind}"] for kind in PII_KINDS} == {
        k: 2 * len(VALUES[k]) for k in PII_KINDS
    }
    phone = VALUES["phone"][0]
    address = VALUES["ipv4"][0]
    date = VALUES["date"][0]
    assert pseudonymize_texts(spark, [f"{phone} {address} {date}T10:00:00"]) == [
        f"{pseudonym[phone]} {pseudonym[address]} {pseudonym[date]}T10:00:00"
    ]


def test_pseudonyms_are_reversible_and_key_dependent(spark, pseudonym):
    texts = [*ALL, " ".join(ALL), "007.010.099.1"]
    assert (
        pseudonymize_texts(spark, pseudonymize_texts(spark, texts), inverse=True)
        == texts
    )
    assert not set(pseudonymize_texts(spark, ALL, "another made-up key")) & set(
        pseudonym.values()
    )


def test_permutes_entire_value_domain(spark):
    addresses = [".".join(f"{n:04d}") for n in range(10_000)]
    permuted = pseudonymize_texts(spark, [" ".join(addresses)])[0].split()
    assert sorted(permuted) == addresses
    assert sum(old == new for old, new in zip(addresses, permuted)) < 10


def test_invalid_values_and_edge_case_texts_are_unchanged(spark):
    texts = [
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "1899-12-31",
        "13/13/2020",
        "666-12-3456",
    ]
    texts += [
        "1700000000001",
        "GB00WEST12345698765432",
        "f4111111111111111e",
        "version 2.0.",
    ]
    texts += [
        "0000-00-00",
        "@" * 99,
        "a." * 20_000 + "@",
        "1" * 50_000,
        *edge_case_texts(),
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_preserves_extra_columns_without_python_udf_or_shuffle(spark):
    rows = [(None, "at 192.0.2.55", "mine", "too", 9)] * 2
    docs = table(
        spark,
        rows,
        "doc_id bigint, text string, values string, kinds string, n_ipv4 int",
    )
    result = pseudonymize(docs, KEY)
    assert (
        result.select("values", "kinds", "n_ipv4").collect() == [("mine", "too", 1)] * 2
    )
    assert not re.search("EvalPython|Exchange", explain_plan(result))
    assert pseudonymize(docs.limit(0), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs, "")
