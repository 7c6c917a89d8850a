-- Every version of every staff member.
SELECT DISTINCT
    staffno::VARCHAR AS staffno, stafffirstname, stafflastname, staffposition, staffstartdate,
    md5(staffno::VARCHAR) AS staff_id
FROM sales_receipt
