from __future__ import annotations

import ipaddress
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.feistel import permute
from ledgerlake.llm.pseudonyms import pseudonymise, depseudonymise
from ledgerlake.llm.queries import pseudonymised_documents
from tests.compare import assert_rows
from tests.llm.prose import prose

# The key and all PII in this module are synthetic test data.
SECRET = "a key for tests"
DATES = {
    "1984-02-29": "%Y-%m-%d",
    "02/29/1984": "%m/%d/%Y",
    "29.02.1984": "%d.%m.%Y",
    "29 February 1984": "%d %B %Y",
    "February 29, 1984": "%B %d, %Y",
}
VALID_PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789", "899-99-9999", "667-01-0001"],
    "phone": ["+1 (212) 555-0142", "212.555.0142", "+44 20 7946 0018", "+4930901820"],
    "ip": ["192.0.2.41", "10.255.100.9"],
    "email": ["Jo.Doe+42@mail.example.com", "amélie@example.org"],
    "date": list(DATES),
}
INVALID_PII_VALUES = "4111111111111112 DE88370400440532013000 666-12-3456 300.1.2.3 1.2.3.4.5 2023-02-30 1850-01-01".split()


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


@pytest.mark.parametrize("radices", [[7], [10, 10], [3, 26, 2, 5]])
def test_cipher_is_invertible_permutation(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    rows = spark.createDataFrame([(digits,) for digits in domain], "plain array<long>")
    rows = rows.withColumn(
        "hidden", permute(F.col("plain"), F.lit(radices), F.lit("key"))
    )
    rows = rows.withColumn(
        "back", permute(F.col("hidden"), F.lit(radices), F.lit("key"), inverse=True)
    ).collect()
    assert sorted(row.hidden for row in rows) == domain
    assert all(row.back == row.plain for row in rows)
    assert sum(row.hidden == row.plain for row in rows) < 8


def test_pseudonyms_are_valid_format_preserving_and_consistent(corpus):
    pii_types = {
        value: pii_type
        for pii_type, values in VALID_PII_VALUES.items()
        for value in values
    }
    rows = (
        pseudonymise(corpus(*enumerate(pii_types)), SECRET).orderBy("doc_id").collect()
    )
    pseudonyms = dict(zip(pii_types, (row.text for row in rows)))
    assert [row.pseudonyms for row in rows] == [
        [(pii_type, pseudonyms[value])] for value, pii_type in pii_types.items()
    ]
    assert all(
        pseudonyms[value] != value
        and (shape(pseudonyms[value]) == shape(value) or "Feb" in value)
        for value in pii_types
    )

    assert all(
        passes_luhn(pseudonyms[value]) and pseudonyms[value][0] == value[0]
        for value in VALID_PII_VALUES["card"]
    )
    for value in VALID_PII_VALUES["iban"]:
        compact = pseudonyms[value].replace(" ", "")
        assert (
            int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4]))
            % 97
            == 1
        )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonyms[value])
        for value in VALID_PII_VALUES["ssn"]
    )
    assert all(
        ipaddress.IPv4Address(pseudonyms[value]) for value in VALID_PII_VALUES["ip"]
    )
    assert pseudonyms["+44 20 7946 0018"].startswith("+44 ") and pseudonyms[
        "Jo.Doe+42@mail.example.com"
    ].endswith(".com")
    assert not pseudonyms["amélie@example.org"].startswith("am")

    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in DATES.items()
            }
        )
        == 1
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d+", pseudonyms["+1 (212) 555-0142"]) == [
        "1",
        *pseudonyms["212.555.0142"].split("."),
    ]


def test_depseudonymise_restores_texts_only_with_correct_secret(corpus):
    values = [
        value for samples in VALID_PII_VALUES.values() for value in samples
    ] + INVALID_PII_VALUES
    rows = [
        (1, ", 😀 ".join(values)),
        (2, f"{prose(1, 40_000)} ({values[0]})."),
        (3, "; ".join(values[:3] * 300)),
    ]
    pseudonymised = (
        pseudonymise(corpus(*rows), SECRET).select("doc_id", "text").collect()
    )
    assert not any(
        value in row.text
        for row in pseudonymised
        for value in values
        if value not in INVALID_PII_VALUES
    )
    assert_rows(depseudonymise(corpus(*pseudonymised), SECRET), rows)
    assert not set(
        map(tuple, depseudonymise(corpus(*pseudonymised), "another key").collect())
    ) & set(rows)


def test_passes_through_non_pii_text_and_edge_case_rows(corpus):
    rows = [
        *enumerate(INVALID_PII_VALUES),
        (1, None),
        (2, ""),
        (2, ""),
        (None, "In 2021, 3.14 cost $1,200 @ 10:45."),
    ]
    assert_rows(
        pseudonymise(corpus(*rows), SECRET),
        [(doc_id, text or "", []) for doc_id, text in rows],
    )
    assert pseudonymise(corpus(), SECRET).count() == 0


def test_query_replaces_pii_without_python_udfs(spark, data_dir, given):
    result_df = pseudonymised_documents(spark, data_dir)
    texts = dict(result_df.select("doc_id", "text").collect())
    pii_pattern = re.compile(
        r"\b\d{16}\b|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b|[\w.]+@[\w.]+\w"
    )
    for row in given("documents"):
        pii_values = [
            value
            for value in pii_pattern.findall(row["text"])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert shape(texts[row["doc_id"]]) == shape(row["text"])
        assert not any(value in texts[row["doc_id"]] for value in pii_values)
        assert pii_values or texts[row["doc_id"]] == row["text"]
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
