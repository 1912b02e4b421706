"""Small made-up landed tables with the awkward cases the model must handle.

All names, e-mails and amounts below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from storeline.plans.entities import ENTITIES

T1 = dt.datetime(2024, 1, 1, 10, 0, 0)
T2 = dt.datetime(2024, 1, 5, 10, 0, 0)
T3 = dt.datetime(2024, 2, 1, 10, 0, 0)

CUSTOMERS = [
    # id, first, last, email, city, country, signup, segment, file, time, row
    (1, " ana ", "o'neil", "ANA@EXAMPLE.COM ", " rio de JANEIRO ", "brasil", "2023-01-05", "Retail", "landing/customers/c1.csv", T1, 1),
    (2, "luis", None, "luis@localhost", "lima", "peru", "2023-02-30", " Premium ", "landing/customers/c1.csv", T1, 2),
    (3, None, None, None, "quito", "ecuador", "2023-03-01", "premium", "landing/customers/c1.csv", T1, 3),
    (3, "eva", "ruiz", "eva@example.com", "quito", "ecuador", "2023-03-01", "Premium", "landing/customers/c2.csv", T2, 1),
    (1, "ana", "changed", "ana@example.com", "x", "y", "2023-01-05", "Premium", "landing/customers/c2.csv", T2, 2),
    (4, "sin", "compras", "sin@example.com", "lima", "peru", "2023-04-01", "Retail", "landing/customers/c2.csv", T2, 3),
    (4, "sin", "compras", "sin@example.com", "lima", "peru", "2023-04-01", "Retail", "landing/customers/c2.csv", T2, 3),
]
PRODUCTS = [
    (10, "Lamp", "hogar", "luz", "0.50", "Acme", "5", "landing/products/p1.csv", T1, 1),
    (11, "Lamp", "hogar", "luz", "20.00", "Acme", "0", "landing/products/p1.csv", T1, 2),
    (12, "Chair", "hogar", "sillas", "12,50", "Acme", "3", "landing/products/p1.csv", T1, 3),
    (13, "Desk", "oficina", "mesas", "100", "Beta", "12.0", "landing/products/p1.csv", T1, 4),
]
ORDERS = [
    (100, 1, "2024-12-29", " WEB ", " COMPLETADO ", "0.86", "landing/orders/o1.json", T1, 1),
    (101, 2, "2024-12-30", "app_movil", "cancelado", "10", "landing/orders/o1.json", T1, 2),
    (102, 3, "2021-01-01", "web", "en proceso", "5", "landing/orders/o1.json", T1, 3),
    (103, 1, None, "web", "completado", "1", "landing/orders/o1.json", T1, 4),
    (104, 4, "2024-06-01", "web", "completado", "abc", "landing/orders/o1.json", T1, 5),
    (105, 1, "2024-06-02", "web", "completado", "-3", "landing/orders/o3.json", T3, 1),
]
LINES = [
    (1000, 100, 10, "1", "0.50", "0.15", "landing/order_lines/l1.json", T1, 1),
    (1001, 100, 10, "1", "0.50", "0.15", "landing/order_lines/l1.json", T1, 2),
    (1002, 101, 11, "2", "20.00", "1", "landing/order_lines/l1.json", T1, 3),
    (1003, 101, 11, "1", "20.00", "1.5", "landing/order_lines/l1.json", T1, 4),
    (1004, 102, 11, "1", "20.00", "0", "landing/order_lines/l1.json", T1, 5),
    (1005, 103, 11, "1", "20.00", "0", "landing/order_lines/l1.json", T1, 6),
    (1006, 100, 11, "0", "20.00", "0", "landing/order_lines/l1.json", T1, 7),
    (1007, 100, None, "0", "20.00", "0", "landing/order_lines/l1.json", T1, 8),
    (1008, 105, 13, "2", "100", "0.10", "landing/order_lines/l0.json", T1, 9),
    (1009, 100, 11, "2", "0", "0", "landing/order_lines/l1.json", T1, 10),
]


def landed(spark):
    data = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS, "order_lines": LINES}
    return {name: spark.createDataFrame(rows, ENTITIES[name].landed_schema())
            for name, rows in data.items()}
