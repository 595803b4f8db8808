"""Related products over users and products made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from ingestline.operators.related import USER_BITS, product_lists, related_products

DEALINGS = "user_id string, product_id string, event string"


def _expected(rows, most, least):
    users = {}
    for user, product, _ in rows:
        if user is not None and product is not None:
            users.setdefault(product, set()).add(user)
    found = {}
    for one, two in permutations(users, 2):
        both = len(users[one] & users[two])
        if both >= least:
            found.setdefault(one, []).append((-both / len(users[one] | users[two]), -both, two.encode()))
    return sorted((one, place, two.decode(), -both, -similarity) for one, partners in found.items()
                  for place, (similarity, both, two) in enumerate(sorted(partners)[:most], 1))


@pytest.mark.parametrize("most, least, block_products, least_blocks", [(10, 2, 1000, 32), (3, 1, 7, 1), (2, 3, 1000, 1)])
def test_equals_a_comparison_of_all_products(spark, tmp_path, most, least, block_products, least_blocks):
    draw = random.Random(most)
    products = ["", " ", "A", "a", "a ", "ß", "￮", "\U0001f600", *(f"p{i}" for i in range(32))]
    rows = [(f"u{int(draw.paretovariate(0.7))}", products[min(39, int(draw.expovariate(0.1)))], "view") for _ in range(400)]
    rows += [(crawler, product, "click") for crawler in ("", "crawler") for product in products]  # two users know everything
    rows += [(f"guest {i}", "A", "view") for i in range(50)] + rows[:60] + [(None, "A", "view"), ("u1", None, "view"), ("loner", "alone", "view")]
    got = related_products(spark.createDataFrame(rows, DEALINGS), f"{tmp_path}/steps", most=most, least_shared=least,
                           block_products=block_products, least_blocks=least_blocks)
    assert sorted(map(tuple, got.collect())) == _expected(rows, most, least)


def test_no_events_have_no_related_products(spark, tmp_path):
    assert related_products(spark.createDataFrame([], DEALINGS), f"{tmp_path}/steps").isEmpty()


def test_a_product_takes_one_number_in_a_list(spark):
    dealings = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "b")], "user_id string, product_id string")
    products = spark.createDataFrame([("a", 0, 0, 1), ("b", 0, 1, 2)], "product_id string, block int, slot int, users long")
    lists = product_lists(dealings, products)
    assert dict(lists.dtypes)["products"] == "array<bigint>"
    assert {r.user_id: r.products for r in lists.collect()} == {"u": [1, (1 << USER_BITS) + 2], "v": [(1 << USER_BITS) + 2]}
