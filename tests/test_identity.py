"""Linking customer ids and merging names, on planted cases."""

from starmart.plans.identity import link_customers, merged_star, name_variants
from starmart.plans.star import typed_sale_records
from starmart.schemas import RAW_FIELDS, RAW_RECORD_SCHEMA
from starmart.sources.tables import read_table, stored_table


def records(spark, rows):
    """Typed sale records that hold only the given fields. All values are made up for the tests."""
    import datetime

    when = datetime.datetime(2024, 1, 1)
    return typed_sale_records(spark.createDataFrame(
        [tuple(row.get(c) for c in RAW_FIELDS) + ("a.csv", when, i) for i, row in enumerate(rows)], RAW_RECORD_SCHEMA
    ))


def customer(i, mail=None, first=None, last=None, code=None):
    return {"sale_customer_id": str(i), "customer_email": mail, "customer_first_name": first, "customer_last_name": last, "customer_postal_code": code}


def test_customers_are_linked_through_chains_and_hot_addresses(spark):
    # A chain of 60 ids, each sharing an address with the next one, in no order.
    ids = [(37 * i) % 61 + 1 for i in range(60)]
    chain = [customer(i, f" Link{k + end}@X.org") for k, i in enumerate(ids) for end in (0, 1)]
    hot = [customer(i, "shop@x.org") for i in range(1000, 1400)]
    named = [customer(2001, None, "Åsa", "Berg", "1"), customer(2000, "b@x.org", " åSA ", "BERG", "1 "), customer(2002, "B@x.org", "Åsa", "Berg", "2")]
    alone = [customer(3000, " ", "Åsa", None, "1"), customer(3001, "", "Åsa", None, "1"), customer(3002), {"customer_email": "shop@x.org"}]
    got = {r.customer_id: (r.person_id, r.ids_of_person) for r in link_customers(records(spark, chain + hot + named + alone + chain)).collect()}
    expected = {i: (min(ids), 60) for i in ids} | {i: (1000, 400) for i in range(1000, 1400)}
    expected |= {i: (2000, 3) for i in (2000, 2001, 2002)} | {i: (i, 1) for i in (3000, 3001, 3002)}
    assert got == expected
    assert link_customers(records(spark, [])).count() == 0


def test_names_merge_into_their_commonest_spelling(spark, scratch):
    stores = ["Pet  Shop", "pet shop ", "pet shop ", "Pét Shop", "Zoo", "zoo", None, ""]
    rows = [{"id": str(i), "store_name": s, "supplier_name": "pet shop", "store_city": f"c{i}", "sale_date": "1/2/2024"} for i, s in enumerate(stores)]
    flat = records(spark, rows)
    variants = name_variants(flat, {"store": "store_name", "supplier": "supplier_name"})
    assert {(r.entity, r.name): (r.merged_name, r.records) for r in variants.collect()} == {
        ("store", "Pet  Shop"): ("pet shop ", 1), ("store", "pet shop "): ("pet shop ", 2), ("store", "Pét Shop"): ("Pét Shop", 1),
        ("store", "Zoo"): ("Zoo", 1), ("store", "zoo"): ("Zoo", 1), ("store", ""): ("", 1), ("supplier", "pet shop"): ("pet shop", 8),
    }
    fact = merged_star(flat, stored_table(variants, scratch, "variants"), lambda table, name: stored_table(table, scratch, name)).collect()
    city = {r["store_id"]: (r["name"], r["city"]) for r in read_table(spark, scratch, "dim_store").collect()}
    assert sorted(city.values(), key=str) == sorted([(None, "c6"), ("", "c7"), ("Zoo", "c4"), ("pet shop ", "c0"), ("Pét Shop", "c3")], key=str)
    sold = {r.sale_id: city[r.store_id][0] if r.store_id else None for r in fact}
    assert sold == dict(enumerate(["pet shop "] * 3 + ["Pét Shop", "Zoo", "Zoo", None, ""]))
