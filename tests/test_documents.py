"""Order documents: rejects, order values and flattened lines."""

import json

from marginflow.sources import listing
from marginflow.sources.tables import LISTING_PAGES, ORDER_DOCS

# Made-up order documents.
GOOD = {
    "orderId": "O1", "creationDate": "2026-05-01T03:00:00.1234567+00:00", "status": "invoiced", "value": 2490,
    "paymentData": {"transactions": [{"payments": [{"paymentSystemName": "Pix", "installments": 1, "value": 1000},
                                                   {"paymentSystemName": "Visa", "installments": 3, "value": 500}]},
                                     {"payments": [{"paymentSystemName": "Visa", "value": 900}]}]},
    "totals": [{"id": "Items", "value": 2000}, {"id": "Discounts", "value": -300}, {"id": "Shipping", "value": 790}],
    "ratesAndBenefitsData": {"rateAndBenefitsIdentifiers": [{"name": "Promo A"}, {}]},
    "marketingData": {"coupon": "frete 0", "utmSource": "ig"},
    "shippingData": {"address": {"state": "SP", "city": "Campinas"}},
    "items": [{"refId": "A1", "name": "Item A1", "quantity": 2, "price": 1000, "sellingPrice": 900, "categoryIds": ["8", "458"]},
              {"refId": "", "sellerSku": "77", "sellingPrice": 990}],
}
NO_PAYMENT = {"orderId": "O2", "creationDate": "bad date", "items": []}


def docs_frame(spark):
    texts = [json.dumps(GOOD), json.dumps(NO_PAYMENT), None, "", '{"orderId": "O3"', "null", "[1, 2]",
             '{"error": "not found"}', '{"orderId": 5}', '{"orderId": "  "}', "<html>error</html>"]
    return spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], ORDER_DOCS)


def test_listing_scan_and_unfetched(spark):
    pages = spark.createDataFrame([(0, None, 1, [("O1",), ("O9",), (None,)], (3,)),
                                   (1, None, 1, [("O9",)], (4,)), (2, None, 2, None, None)], LISTING_PAGES)
    assert listing.scan_listing(pages).count() == 4
    got = listing.unfetched_listed_orders(pages, docs_frame(spark)).collect()
    assert [(r["order_id"], r["listings"], r["last_advertised_total"]) for r in got] == [("O9", 2, 4)]
