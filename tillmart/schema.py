"""Schemas for the three source feeds delivered by outlets and the star schema built from them.

Column names and object keys preserve the misspellings in the till exports (``neighorhood``,
``stoctquantity``, ``merchendise``, ``reciept``), because headers and keys are matched exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE_TYPE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Sentinel string that tills write for missing values. It is distinct from a SQL null.
PLACEHOLDER = "NULL"

Columns = dict[str, DataType]


def to_struct(columns: Columns) -> StructType:
    """Build a Spark schema from an ordered mapping of column names to data types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Dimension:
    """A group of receipt columns that describes one entity, such as a customer."""

    name: str
    key: str
    id: str
    attributes: Columns


@dataclass(frozen=True, eq=False)
class Feed:
    """A source file in a delivery. ``repetitive`` columns usually have low combined cardinality."""

    name: str
    object_key: str
    file_columns: Columns
    repetitive: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        """The expected CSV header line."""
        return ",".join(self.file_columns)

    @property
    def columns(self) -> Columns:
        """The file columns, followed by the upload metadata columns."""
        return self.file_columns | UPLOAD


UPLOAD: Columns = {"uploadno": LONG, "uploaddate": DATE_TYPE}

# Sale line columns. Receipts have no line number, so these form a line's composite key.
SALE: Columns = {
    "transactionno": LONG,
    "transactiontime": STRING,
    "transactiondate": DATE_TYPE,
    "salesoutletno": LONG,
    "staffno": LONG,
    "customerno": LONG,
    "productno": LONG,
    "quantity": LONG,
    "unitprice": MONEY,
    "saleamount": MONEY,
}

STAFF = Dimension(
    name="staff",
    key="staffno",
    id="staff_id",
    attributes={
        "stafffirstname": STRING,
        "stafflastname": STRING,
        "staffposition": STRING,
        "staffstartdate": DATE_TYPE,
    },
)

CUSTOMER = Dimension(
    name="customer",
    key="customerno",
    id="customer_id",
    attributes={
        "customerfirstname": STRING,
        "customersurname": STRING,
        "customeremail": STRING,
        "customersince": DATE_TYPE,
        "loyaltycardnumber": STRING,
        "dateofbirth": DATE_TYPE,
        "gender": STRING,
        "birthyear": STRING,
    },
)

PRODUCT = Dimension(
    name="product",
    key="productno",
    id="product_id",
    attributes={
        "productgroup": STRING,
        "productcategory": STRING,
        "producttype": STRING,
        "productname": STRING,
        "productdescription": STRING,
        "volume": INT,
        "unitofmeasure": STRING,
        "currentwholesaleprice": MONEY,
        "currentretailprice": MONEY,
        "istaxexempt": STRING,
        "ispromoitem": STRING,
        "isnewproduct": STRING,
    },
)

OUTLET = Dimension(
    name="sales_outlet",
    key="salesoutletno",
    id="salesoutlet_id",
    attributes={
        "salesoutlettype": STRING,
        "storesquarefeet": INT,
        "storeaddress": STRING,
        "storecity": STRING,
        "storestateprovince": STRING,
        "storetelephone": STRING,
        "storepostalcode": STRING,
        "storelongitude": DOUBLE,
        "storelatitude": DOUBLE,
        "neighorhood": STRING,
        "storemanagername": STRING,
    },
)

DATE = Dimension(
    name="date",
    key="transactiondate",
    id="date_id",
    attributes={
        "dayofweekno": INT,
        "dayofweekname": STRING,
        "dayofmonthno": INT,
        "weekno": INT,
        "weekname": STRING,
        "monthno": INT,
        "monthname": STRING,
        "quarterno": INT,
        "quartername": STRING,
        "year": INT,
    },
)

DIMENSIONS = (STAFF, CUSTOMER, PRODUCT, OUTLET, DATE)

GOALS: Columns = {
    "beans": MONEY,
    "beverage": MONEY,
    "food": MONEY,
    "merchendise": MONEY,
    "totalgoal": MONEY,
}

PASTRY_COUNTS: Columns = {
    "stoctquantity": LONG,
    "soldquantity": LONG,
    "waste": LONG,
    "wastepercentage": DOUBLE,
}

# Business key of a pastry inventory record.
PASTRY_KEY = ("salesoutletno", "productno", "transactiondate")

RECEIPTS = Feed(
    name="sales_receipt",
    object_key="sales-reciept/SalesReciept.csv",
    file_columns={
        **SALE,
        **STAFF.attributes,
        **CUSTOMER.attributes,
        **PRODUCT.attributes,
        **OUTLET.attributes,
        **DATE.attributes,
    },
    repetitive=(PRODUCT.key, *PRODUCT.attributes),
)

TARGETS = Feed(
    name="sales_target",
    object_key="sales-target/SalesTarget.csv",
    file_columns={"salesoutletno": LONG, "monthyear": STRING, **GOALS},
)

INVENTORY = Feed(
    name="pastry_inventory",
    object_key="pastry-inventory/PastryInventory.csv",
    file_columns={
        "salesoutletno": LONG,
        "productno": LONG,
        **PASTRY_COUNTS,
        "transactiondate": DATE_TYPE,
    },
)

FEEDS = (RECEIPTS, TARGETS, INVENTORY)
OBJECT_KEYS = tuple(feed.object_key for feed in FEEDS)

# Uploaded files awaiting ingestion, one row per line of text.
LANDING_LINES: Columns = {
    "uploadno": LONG,
    "lineno": LONG,
    "objectkey": STRING,
    "linetext": STRING,
}

# One row per file arrival notification.
UPLOAD_LOG: Columns = {
    "uploadno": LONG,
    "deliveryno": LONG,
    "salesoutletno": LONG,
    "objectkey": STRING,
    "uploadedat": TIMESTAMP,
}

# Feed columns that are renamed in the star schema.
STAR_NAMES = {"transactiondate": "date", "neighorhood": "neighbourhood"}

STAR_TABLES: dict[str, Columns] = {
    STAFF.name: {"staffno": STRING, **STAFF.attributes, "staff_id": STRING},
    CUSTOMER.name: {
        "customerno": STRING,
        **CUSTOMER.attributes,
        "birthyear": INT,
        "customer_id": STRING,
    },
    PRODUCT.name: {"productno": STRING, **PRODUCT.attributes, "product_id": STRING},
    OUTLET.name: {
        "salesoutletno": STRING,
        **{
            STAR_NAMES.get(name, name): data_type
            for name, data_type in OUTLET.attributes.items()
        },
        "salesoutlet_id": STRING,
    },
    DATE.name: {
        "date": DATE_TYPE,
        **DATE.attributes,
        "date_id": STRING,
        "month_id": STRING,
    },
    RECEIPTS.name: {
        "transactionno": STRING,
        "transactiontime": STRING,
        "date_id": STRING,
        "salesoutlet_id": STRING,
        "staff_id": STRING,
        "customer_id": STRING,
        "product_id": STRING,
        "quantity": LONG,
        "unitprice": MONEY,
        "saleamount": MONEY,
        "transaction_id": STRING,
    },
    TARGETS.name: {
        "salesoutlet_id": STRING,
        "monthyear": STRING,
        "month_id": STRING,
        "year": STRING,
        **GOALS,
        "salestargetno": STRING,
        "sales_target_id": STRING,
    },
    INVENTORY.name: {
        "salesoutlet_id": STRING,
        "product_id": STRING,
        **PASTRY_COUNTS,
        "date_id": STRING,
        "inventoryno": STRING,
        "inventory_id": STRING,
    },
}
