"""Cascade recipes for the eight fillable fields of sales-document items.

Key parts are curated code columns; every part is read as stripped text with
NULL as ''. Supports are the minimum count of a key's winning value.
"""

from __future__ import annotations

from fieldfill.operators.cascade import CascadeSpec, Level

SOLD = "SOLDTOPARTY"
SHIP = "SHIPTOPARTY"
DT = "SALESDOCUMENTTYPE"
ORG = "SALESORGANIZATION"
CHANNEL = "DISTRIBUTIONCHANNEL"
DIVISION = "ORGANIZATIONDIVISION"
SC = "SHIPPINGCONDITION"
SP = "SHIPPINGPOINT"
PLANT = "PLANT"
AREA = (ORG, CHANNEL, DIVISION)

PAYMENT_TERMS = "CUSTOMERPAYMENTTERMS"
SALES_GROUP = "SALESGROUP"
HEADER_TERMS = "HEADERINCOTERMSCLASSIFICATION"
ITEM_TERMS = "ITEMINCOTERMSCLASSIFICATION"
SHIPPING_CONDITION = SC
SHIPPING_POINT = SP
SALES_OFFICE = "SALESOFFICE"

# The eight target fields, in reporting order.
TARGETS = (PAYMENT_TERMS, SALES_GROUP, HEADER_TERMS, ITEM_TERMS,
           SHIPPING_CONDITION, SHIPPING_POINT, PLANT, SALES_OFFICE)

payment_terms = CascadeSpec(PAYMENT_TERMS, (
    Level((SOLD, DT), 3),
    Level((SOLD,), 2),
    Level((DT, ORG)),
    Level((ORG,)),
))

sales_group = CascadeSpec(SALES_GROUP, (
    Level((SOLD, DT) + AREA),
    Level((SOLD, DT)),
    Level((SOLD,)),
    Level((DT,) + AREA),
    Level(AREA),
    Level((ORG,)),
))

_incoterm_levels = (
    Level((SOLD, DT, ORG, SC), 5),
    Level((SOLD, DT, ORG), 3),
    Level((SHIP, DT, ORG), 3),
    Level((SOLD, SC), 3),
    Level((SOLD,), 2),
    Level((SHIP,), 2),
    Level((DT, ORG, SC)),
    Level((DT, ORG)),
    Level((ORG,)),
)
header_terms = CascadeSpec(HEADER_TERMS, _incoterm_levels)
item_terms = CascadeSpec(ITEM_TERMS, _incoterm_levels)

# Not ordered by specificity: the customer-and-type level comes last.
shipping_condition = CascadeSpec(SHIPPING_CONDITION, (
    Level((SOLD, DT, SP), 3),
    Level((SHIP, DT, SP), 3),
    Level((DT, PLANT, SP)),
    Level((DT, SP)),
    Level((SP,)),
    Level((SOLD, DT), 2),
))

# Shipping condition as a number: all-digit text, else 0.
SHIP_COND_NUM_SQL = (
    "coalesce(CASE WHEN SHIPPINGCONDITION RLIKE '^[0-9]+$' "
    "THEN try_cast(SHIPPINGCONDITION AS INT) END, 0)")
# Service flag: conditions 94 and up, or the two service document types.
SERVICE_FLAG_SQL = (
    "CASE WHEN _ship_cond_num >= 94 OR SALESDOCUMENTTYPE IN ('ZMUN', 'ZMUT') "
    "THEN '1' ELSE '0' END")

shipping_point = CascadeSpec(
    SHIPPING_POINT,
    (
        Level((PLANT,), fit_filter="_ship_cond_num = 18", guard="_ship_cond_num = 18"),
        Level((PLANT, "_service_flag"), skip_empty=True),
        Level((PLANT,), fit_filter="_ship_cond_num BETWEEN 18 AND 20",
              guard="_ship_cond_num BETWEEN 18 AND 20"),
        Level((PLANT, "_service_flag"), lookup_of=2, probe_keys=(PLANT, "'1'"), skip_empty=True),
        Level((PLANT, "_service_flag"), lookup_of=2, probe_keys=(PLANT, "'0'"), skip_empty=True),
    ),
    ignore_null_target=True,
    derived=(("_ship_cond_num", SHIP_COND_NUM_SQL), ("_service_flag", SERVICE_FLAG_SQL)),
)

# An empty plant is a valid answer here.
plant = CascadeSpec(PLANT, (Level((SP,)), Level((ORG,))), ignore_null_target=True)

sales_office = CascadeSpec(SALES_OFFICE, (), ignore_null_target=True)

ALL_SPECS = (payment_terms, sales_group, header_terms, item_terms,
             shipping_condition, shipping_point, plant, sales_office)
SPEC_BY_TARGET = {s.target: s for s in ALL_SPECS}
