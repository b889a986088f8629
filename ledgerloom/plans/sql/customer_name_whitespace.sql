-- Raw CRM customers whose first or last name is padded.
SELECT *
FROM crm_cust_info
WHERE cst_firstname <> trim(cst_firstname, ' ') OR cst_lastname <> trim(cst_lastname, ' ')
