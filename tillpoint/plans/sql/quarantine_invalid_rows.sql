-- Raw records failing the load's rules, with every reason (DuckDB dialect).
WITH raw AS (
  SELECT record_no,
    CASE WHEN isnan(Transaction_ID) THEN NULL ELSE Transaction_ID END AS Transaction_ID,
    CASE WHEN isnan(Customer_ID) THEN NULL ELSE Customer_ID END AS Customer_ID,
    Name,
    Email,
    CASE WHEN isnan(Phone) THEN NULL ELSE Phone END AS Phone,
    Address,
    City,
    State,
    CASE WHEN isnan(Zipcode) THEN NULL ELSE Zipcode END AS Zipcode,
    Country,
    CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
    Gender,
    Income,
    Customer_Segment,
    Date,
    CASE WHEN isnan(Year) THEN NULL ELSE Year END AS Year,
    Month,
    Time,
    CASE WHEN isnan(Total_Purchases) THEN NULL ELSE Total_Purchases END AS Total_Purchases,
    CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
    CASE WHEN isnan(Total_Amount) THEN NULL ELSE Total_Amount END AS Total_Amount,
    Product_Category,
    Product_Brand,
    Product_Type,
    Feedback,
    Shipping_Method,
    Payment_Method,
    Order_Status,
    CASE WHEN isnan(Ratings) THEN NULL ELSE Ratings END AS Ratings,
    products
  FROM retail_raw
)
SELECT record_no, list_sort(list_filter([
    CASE WHEN Age IS NOT NULL AND (Age < 18 OR Age > 100) THEN 'age_out_of_range' END,
    CASE WHEN NOT coalesce(regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN Total_Purchases IS NOT NULL AND Total_Purchases <= 0 THEN 'bad_quantity' END,
    CASE WHEN Ratings IS NOT NULL AND (Ratings <> floor(Ratings) OR Ratings < 1 OR Ratings > 5) THEN 'bad_rating' END,
    CASE WHEN Customer_ID IS NULL THEN 'missing_customer_id' END,
    CASE WHEN Transaction_ID IS NULL THEN 'missing_transaction_id' END,
    CASE WHEN coalesce(Amount < 0, false) OR coalesce(Total_Amount < 0, false) THEN 'negative_amount' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM raw WHERE len(list_filter([
    CASE WHEN Age IS NOT NULL AND (Age < 18 OR Age > 100) THEN 1 END,
    CASE WHEN NOT coalesce(regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL, false) THEN 1 END,
    CASE WHEN Total_Purchases IS NOT NULL AND Total_Purchases <= 0 THEN 1 END,
    CASE WHEN Ratings IS NOT NULL AND (Ratings <> floor(Ratings) OR Ratings < 1 OR Ratings > 5) THEN 1 END,
    CASE WHEN Customer_ID IS NULL THEN 1 END, CASE WHEN Transaction_ID IS NULL THEN 1 END,
    CASE WHEN coalesce(Amount < 0, false) OR coalesce(Total_Amount < 0, false) THEN 1 END
  ], lambda x: x IS NOT NULL)) > 0
