"""Evaluate the default span model on handwritten sentences held out from its synthetic training data."""

import re

import pytest

from rainledger.llm.pii import find_personal_data, fit_span_model
from rainledger.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import documents

# All names, numbers and credentials are fictitious. Ground-truth spans are annotated as «kind|value».
ANNOTATED_SENTENCES = """
You can reach the front desk on «phone|(415) 555-0132» between nine and five.
If I don't pick up, try my cell, «phone|212-555-0187».
Questions? Call «phone|646.555.0110» or stop by the shop.
Rufen Sie uns an, Telefon «phone|030 55501234», wir helfen gern.
Pour réserver, téléphone : «phone|01 55 50 12 34» (le matin seulement).
Her number is «phone|503-555-0144», but she rarely answers.
Tel. «phone|020 7946 0958», fax «phone|020 7946 0959»
Text me at «phone|(312) 555-0199» when you land.
The applicant's SSN is «ssn|219-09-9999» according to the form.
Social Security number: «ssn|457-55-5462»
Name: J. Doe, born 1980, «ssn|536-22-1874», single.
Please wire the deposit to «iban|DE89 3704 0044 0532 0130 00» by Friday.
Bank details: IBAN «iban|GB82 WEST 1234 5698 7654 32», sort code on request.
Virement sur le compte «iban|FR1420041010050500013M02606» avant le 5.
Write to «email|jane.roe [at] example [dot] org» for a copy of the slides.
Maintainer: «email|sam(at)example.net»
The login came from «ip|2001:db8:85a3:0:0:8a2e:370:7334» shortly after midnight.
ping «ip|2001:db8::8a2e:1» timed out twice
I paid with my Visa, «card|4111.1111.1111.1111», and was charged twice.
Card «card|4242 4242 4242 4242» 12/29 was declined.
export API_KEY=«secret|q7Lw0ZtR4nVb82KxYp5HdM1s»
Authorization: Bearer «secret|f3Kq9Xv2Lm8Rt5Wz1Yb7Nc4Hd6Jp0Sa»
  "client_secret": "«secret|9b1f7c3e5a2d48f6b0c4e8a1d7f3b592»",
DB_PASSWORD="«secret|Tr0ub4dorHorse9Staple»"
const accessToken = '«secret|Zx81Qm4Lk0Pw7Vn3Rb6Ty2Hc»';
homePhone=«phone|617-555-0123»&submit=1
{"user_ssn": "«ssn|612449087»", "active": true}
Your order 112-5550134-7720418 has shipped.
Tracking number 9400111899223344556677 was scanned at the depot.
ISBN 978-0-306-40615-7, second edition, 412 pages.
Fixed in commit 3f2a9c1d8e7b6a5f4c3d2e1f0a9b8c7d6e5f4a3b last week.
sha256: 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08
The city had 8 336 817 inhabitants and a budget of 101 000 000 000 dollars.
The event was logged at 2021-03-04 12:30:45 and cleared at 12:31:02.
created_timestamp=1614861045
Upgrade to version 10.0.19041.1237 before installing.
Invoice no. 2023004512 is due in thirty days.
The lottery numbers were 04 11 23 35 42 49.
Light travels 299792458 metres in a second.
See docs/reference/2019/getting-started for details.
The request id was 123e4567-e89b-12d3-a456-426614174000.
{"order_id": "482910573", "item_count": 3}
Part 555-201-3398 fits all models built after 2015.
Between 1998-2004 and 2010-2016 the rate hardly moved.
md5sum=d41d8cd98f00b204e9800998ecf8427e
The function parse_header_v2_with_options returns a list.
""".strip().splitlines()

ANNOTATED_PERSON_SENTENCES = """
The minutes were taken by Mrs. «name|Okafor» and approved without changes.
Hello, my name is «name|Jane Roe» and I would like to cancel.
We were seen by Dr «name|Anna Lindqvist» on the second floor.
Sehr geehrte Frau «name|Müller-Weiß», vielen Dank für Ihren Brief.
Ein Vortrag von Prof. Dr. «name|Erika Mustermann» im Hörsaal.
Veuillez contacter Mme «name|Dupont» avant lundi.
Nombre: «name|Juan Pérez García»
She moved to «address|221 Maple Street» last spring.
Send the keys to «address|4807 North Hill Rd», second door.
Er wohnt in der «address|Musterstraße 12a» in Köln.
Elle habite au «address|18 rue des Lilas» depuis mai.
Vive en la «address|calle Mayor, 7» con su hermana.
He was born on «birthdate|March 4, 1971» in a small town.
Date of birth: «birthdate|1984-11-23»
Sie wurde geboren am «birthdate|3. Oktober 1962» in Ulm.
DOB «birthdate|07/19/1990», no known allergies.
The report was published on March 4, 2011 and revised later.
Die Frist endet am 31.12.2020 um Mitternacht.
Last updated 2019-06-30 by the build server.
Product name: Rain Gauge Deluxe
The band's name is Quiet Weather.
Host name: Gandalf
They walked down Maple Street to the river.
The request took 40 ms. Then it failed.
All 500 Wall Street firms took part.
""".strip().splitlines()

ANNOTATION_PATTERN = re.compile(r"«(\w+)\|(.*?)»")


def unmarked(sentence: str) -> str:
    return ANNOTATION_PATTERN.sub(r"\2", sentence)


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


@pytest.mark.parametrize(
    "sentences",
    [ANNOTATED_SENTENCES, ANNOTATED_PERSON_SENTENCES],
    ids=["codes", "people"],
)
def test_default_model_generalizes_to_held_out_sentences(spark, model, sentences):
    expected = {
        (doc_id, match[1], start, start + len(match[2]))
        for doc_id, sentence in enumerate(sentences)
        for match in ANNOTATION_PATTERN.finditer(sentence)
        for start in [len(unmarked(sentence[: match.start()]))]
    }
    docs_df = documents(spark, enumerate(map(unmarked, sentences)))
    rows = find_personal_data(docs_df, model).collect()
    predicted = {
        (row.doc_id, span.kind, span.start, span.end)
        for row in rows
        for span in row.spans
        if not span.base
    }
    errors = [
        (kind, sentences[doc_id]) for doc_id, kind, *_ in sorted(expected ^ predicted)
    ]
    assert len(expected & predicted) >= 0.85 * max(
        len(expected), len(predicted)
    ), errors
