"""Deliveries are taken or refused as a whole. All files here are made up for the test."""

from weekcast.sources.intake import Delivery, take_in
from weekcast.sources.versioned import VersionedStore

HEADER = "order_id,product_id,price,freight_value,comment"


def test_usable_deliveries_load_once_and_mended_ones_later(spark, tmp_path):
    files = {"jan": f'{HEADER}\na,p,1.5,,"two\nlines, ""quoted"""\nb,p,,0,\n', "feb": "price,comment,freight_value,product_id,order_id\n2,x,3,q,c\n",
             "mar": "order_id,product_id,freight_value\nd,p,1\ne,p,1\n", "apr": f"{HEADER}\nf,p,unknown,1,\ng,p,1,1,\n", "may": f"{HEADER}\n"}
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(text)
    deliveries = [Delivery("items", name, str(tmp_path / name)) for name in files]
    store = VersionedStore(spark, str(tmp_path / "store"))

    def loaded():
        return sorted((r.order_id, r.price, r.freight_value) for r in store.read("items").collect())

    report = {tuple(r) for r in take_in(store, deliveries).collect()}
    assert report == {("items", "jan", 2, True, None), ("items", "feb", 1, True, None), ("items", "may", 0, True, None),
                      ("items", "mar", 2, False, "missing_column"), ("items", "apr", 2, False, "bad_value")}
    assert loaded() == [("a", 1.5, None), ("b", None, 0.0), ("c", 2.0, 3.0)]
    assert {r.delivery: bytes(r.content).decode() for r in store.read("refused").collect()} == {"items/mar": files["mar"], "items/apr": files["apr"]}

    version = store.valid()
    assert {tuple(r) for r in take_in(store, deliveries).collect()} == report and store.valid() == version

    (tmp_path / "mended").mkdir()
    (tmp_path / "mended" / "part.csv").write_text(files["apr"].replace("unknown", "7"))
    again = take_in(store, [*deliveries[:3], Delivery("items", "apr", str(tmp_path / "mended"))])
    assert ("items", "apr", 2, True, None) in {tuple(r) for r in again.collect()}
    assert loaded() == [("a", 1.5, None), ("b", None, 0.0), ("c", 2.0, 3.0), ("f", 7.0, 1.0), ("g", 1.0, 1.0)]
