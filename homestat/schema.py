"""Field lists and declared types of the property feed exports.

The export layouts are fixed by the feed queries: a closed-sale export has 79
fields and a new-listing export 70 distinct fields, each in a fixed order.
Types are declared here once; text read from files or feed pages is cast to
them at ingest.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header of the closed-sale export, in export order (79 field names).
SOLD_FIELDS: list[str] = [
    "BuyerAgentAOR", "ListAgentAOR", "Flooring", "ViewYN", "WaterfrontYN", "BasementYN",
    "PoolPrivateYN", "OriginalListPrice", "ListingKey", "CloseDate", "ClosePrice",
    "ListAgentFirstName", "ListAgentLastName", "Latitude", "Longitude", "UnparsedAddress",
    "PropertyType", "LivingArea", "ListPrice", "DaysOnMarket", "ListOfficeName",
    "BuyerOfficeName", "CoListOfficeName", "ListAgentFullName", "CoListAgentFirstName",
    "CoListAgentLastName", "BuyerAgentMlsId", "BuyerAgentFirstName", "BuyerAgentLastName",
    "FireplacesTotal", "AssociationFeeFrequency", "AboveGradeFinishedArea", "ListingKeyNumeric",
    "MLSAreaMajor", "TaxAnnualAmount", "CountyOrParish", "MlsStatus", "ElementarySchool",
    "AttachedGarageYN", "ParkingTotal", "BuilderName", "PropertySubType", "LotSizeAcres",
    "SubdivisionName", "BuyerOfficeAOR", "YearBuilt", "StreetNumberNumeric", "ListingId",
    "BathroomsTotalInteger", "City", "TaxYear", "BuildingAreaTotal", "BedroomsTotal",
    "ContractStatusChangeDate", "ElementarySchoolDistrict", "CoBuyerAgentFirstName",
    "PurchaseContractDate", "ListingContractDate", "BelowGradeFinishedArea", "BusinessType",
    "StateOrProvince", "CoveredSpaces", "MiddleOrJuniorSchool", "FireplaceYN", "Stories",
    "HighSchool", "Levels", "LotSizeDimensions", "LotSizeArea", "MainLevelBedrooms",
    "NewConstructionYN", "GarageSpaces", "HighSchoolDistrict", "PostalCode", "AssociationFee",
    "LotSizeSquareFeet", "MiddleOrJuniorSchoolDistrict", "OriginatingSystemName",
    "OriginatingSystemSubName",
]

# Header of the new-listing export as the feed query writes it (81 names; 11 repeat).
LISTING_HEADER: list[str] = [
    "OriginalListPrice", "ListingKey", "CloseDate", "ClosePrice", "ListAgentFirstName",
    "ListAgentLastName", "Latitude", "Longitude", "UnparsedAddress", "PropertyType", "LivingArea",
    "ListPrice", "DaysOnMarket", "ListOfficeName", "BuyerOfficeName", "CoListOfficeName",
    "ListAgentFullName", "CoListAgentFirstName", "CoListAgentLastName", "BuyerAgentMlsId",
    "BuyerAgentFirstName", "BuyerAgentLastName", "FireplacesTotal", "AssociationFeeFrequency",
    "AboveGradeFinishedArea", "ListingKeyNumeric", "MLSAreaMajor", "TaxAnnualAmount",
    "CountyOrParish", "PropertyType", "MlsStatus", "ElementarySchool", "ListAgentFirstName",
    "AttachedGarageYN", "ParkingTotal", "BuilderName", "PropertySubType", "LotSizeAcres",
    "SubdivisionName", "BuyerOfficeAOR", "YearBuilt", "DaysOnMarket", "StreetNumberNumeric",
    "LivingArea", "ListingId", "BathroomsTotalInteger", "City", "TaxYear", "BuildingAreaTotal",
    "BedroomsTotal", "ContractStatusChangeDate", "Longitude", "ElementarySchoolDistrict",
    "CoBuyerAgentFirstName", "PurchaseContractDate", "ListingContractDate",
    "BelowGradeFinishedArea", "BusinessType", "Latitude", "ListPrice", "StateOrProvince",
    "CoveredSpaces", "MiddleOrJuniorSchool", "FireplaceYN", "Stories", "HighSchool", "Levels",
    "ListAgentLastName", "CloseDate", "LotSizeDimensions", "LotSizeArea", "MainLevelBedrooms",
    "NewConstructionYN", "GarageSpaces", "HighSchoolDistrict", "PostalCode", "BuyerOfficeName",
    "AssociationFee", "LotSizeSquareFeet", "MiddleOrJuniorSchoolDistrict", "UnparsedAddress",
]

# A repeated name holds the same value twice, so the listing layout keeps its first place.
LISTING_FIELDS: list[str] = list(dict.fromkeys(LISTING_HEADER))

# Contract dates, exported as text and parsed leniently.
DATE_FIELDS: list[str] = [
    "ListingContractDate", "PurchaseContractDate", "CloseDate", "ContractStatusChangeDate",
]

# Numbers the analysis validates; exported as text and parsed leniently.
TEXT_NUMERIC_FIELDS: list[str] = [
    "ClosePrice", "LivingArea", "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger",
]

DOUBLE_FIELDS: list[str] = [
    "OriginalListPrice", "ListPrice", "ClosePrice", "TaxAnnualAmount", "AssociationFee",
    "Latitude", "Longitude", "LivingArea", "AboveGradeFinishedArea", "BelowGradeFinishedArea",
    "BuildingAreaTotal", "LotSizeAcres", "LotSizeArea", "LotSizeSquareFeet", "DaysOnMarket",
    "BedroomsTotal", "MainLevelBedrooms", "BathroomsTotalInteger", "FireplacesTotal",
    "ParkingTotal", "CoveredSpaces", "GarageSpaces", "Stories", "YearBuilt", "TaxYear",
    "StreetNumberNumeric",
]

LONG_FIELDS: list[str] = ["ListingKeyNumeric"]

BOOLEAN_FIELDS: list[str] = [
    "AttachedGarageYN", "FireplaceYN", "NewConstructionYN",
    "ViewYN", "WaterfrontYN", "BasementYN", "PoolPrivateYN",
]

# The column that names the monthly export a history row came from.
EXTRACT_MONTH = "extract_month"


def field_type(name: str) -> T.DataType:
    """Declared Spark type of an export field; every other field is text."""
    if name in DATE_FIELDS:
        return T.DateType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    if name in LONG_FIELDS:
        return T.LongType()
    if name in BOOLEAN_FIELDS:
        return T.BooleanType()
    return T.StringType()


def export_schema(fields: list[str]) -> T.StructType:
    """Typed schema of an export layout."""
    return T.StructType([T.StructField(f, field_type(f), True) for f in fields])
