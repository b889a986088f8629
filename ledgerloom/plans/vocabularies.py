"""Code vocabularies of the CRM and ERP systems: label -> accepted codes.

Codes are matched after trimming spaces and upper-casing.
"""

# CRM marital status codes.
MARITAL_STATUS = {"Single": ["S"], "Married": ["M"]}

# CRM gender codes; full words are not recognised.
CRM_GENDER = {"Female": ["F"], "Male": ["M"]}

# ERP gender codes and words.
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}

# CRM product line codes.
PRODUCT_LINE = {"Mountain": ["M"], "Road": ["R"], "Other Sales": ["S"], "Touring": ["T"]}

# ERP country codes with a standard name; other values are kept as written.
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}

# Customer-number prefix some ERP demographics carry.
ERP_CUSTOMER_PREFIX = "NAS"
