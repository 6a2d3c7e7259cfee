-- Unweighted mean of product ratings.
-- Built on the cleaning steps of clean_transactions.sql (DuckDB dialect).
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
),
dedup AS (
  SELECT min(record_no) AS record_no, Transaction_ID, Customer_ID, Name, Email, Phone, Address, City, State, Zipcode, Country, Age, Gender, Income, Customer_Segment, Date, Year, Month, Time, Total_Purchases, Amount, Total_Amount, Product_Category, Product_Brand, Product_Type, Feedback, Shipping_Method, Payment_Method, Order_Status, Ratings, products
  FROM raw GROUP BY Transaction_ID, Customer_ID, Name, Email, Phone, Address, City, State, Zipcode, Country, Age, Gender, Income, Customer_Segment, Date, Year, Month, Time, Total_Purchases, Amount, Total_Amount, Product_Category, Product_Brand, Product_Type, Feedback, Shipping_Method, Payment_Method, Order_Status, Ratings, products
),
prepared AS (
  SELECT * REPLACE (CASE Product_Brand WHEN 'Whirepool' THEN 'Whirlpool' WHEN 'Mitsubhisi' THEN 'Mitsubishi' ELSE Product_Brand END AS Product_Brand),
    CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(Date, '%m/%d/%Y') END AS Date_Key
  FROM dedup WHERE Transaction_ID IS NOT NULL AND Customer_ID IS NOT NULL
),
stats AS (
  SELECT median(Date_Key) AS m_date, median(Age) AS m_Age, median(Amount) AS m_Amount, median(Total_Amount) AS m_Total_Amount, median(Total_Purchases) AS m_Total_Purchases, median(Zipcode) AS m_Zipcode, median(Ratings) AS m_Ratings
  FROM prepared
),
modes AS (
  SELECT
    (SELECT Name FROM prepared WHERE Name IS NOT NULL GROUP BY Name ORDER BY count(*) DESC, Name LIMIT 1) AS mode_Name,
    (SELECT Email FROM prepared WHERE Email IS NOT NULL GROUP BY Email ORDER BY count(*) DESC, Email LIMIT 1) AS mode_Email,
    (SELECT Address FROM prepared WHERE Address IS NOT NULL GROUP BY Address ORDER BY count(*) DESC, Address LIMIT 1) AS mode_Address,
    (SELECT City FROM prepared WHERE City IS NOT NULL GROUP BY City ORDER BY count(*) DESC, City LIMIT 1) AS mode_City,
    (SELECT State FROM prepared WHERE State IS NOT NULL GROUP BY State ORDER BY count(*) DESC, State LIMIT 1) AS mode_State,
    (SELECT Country FROM prepared WHERE Country IS NOT NULL GROUP BY Country ORDER BY count(*) DESC, Country LIMIT 1) AS mode_Country,
    (SELECT Gender FROM prepared WHERE Gender IS NOT NULL GROUP BY Gender ORDER BY count(*) DESC, Gender LIMIT 1) AS mode_Gender,
    (SELECT Income FROM prepared WHERE Income IS NOT NULL GROUP BY Income ORDER BY count(*) DESC, Income LIMIT 1) AS mode_Income,
    (SELECT Customer_Segment FROM prepared WHERE Customer_Segment IS NOT NULL GROUP BY Customer_Segment ORDER BY count(*) DESC, Customer_Segment LIMIT 1) AS mode_Customer_Segment,
    (SELECT Month FROM prepared WHERE Month IS NOT NULL GROUP BY Month ORDER BY count(*) DESC, Month LIMIT 1) AS mode_Month,
    (SELECT Time FROM prepared WHERE Time IS NOT NULL GROUP BY Time ORDER BY count(*) DESC, Time LIMIT 1) AS mode_Time,
    (SELECT Product_Category FROM prepared WHERE Product_Category IS NOT NULL GROUP BY Product_Category ORDER BY count(*) DESC, Product_Category LIMIT 1) AS mode_Product_Category,
    (SELECT Product_Brand FROM prepared WHERE Product_Brand IS NOT NULL GROUP BY Product_Brand ORDER BY count(*) DESC, Product_Brand LIMIT 1) AS mode_Product_Brand,
    (SELECT Product_Type FROM prepared WHERE Product_Type IS NOT NULL GROUP BY Product_Type ORDER BY count(*) DESC, Product_Type LIMIT 1) AS mode_Product_Type,
    (SELECT Feedback FROM prepared WHERE Feedback IS NOT NULL GROUP BY Feedback ORDER BY count(*) DESC, Feedback LIMIT 1) AS mode_Feedback,
    (SELECT Shipping_Method FROM prepared WHERE Shipping_Method IS NOT NULL GROUP BY Shipping_Method ORDER BY count(*) DESC, Shipping_Method LIMIT 1) AS mode_Shipping_Method,
    (SELECT Payment_Method FROM prepared WHERE Payment_Method IS NOT NULL GROUP BY Payment_Method ORDER BY count(*) DESC, Payment_Method LIMIT 1) AS mode_Payment_Method,
    (SELECT Order_Status FROM prepared WHERE Order_Status IS NOT NULL GROUP BY Order_Status ORDER BY count(*) DESC, Order_Status LIMIT 1) AS mode_Order_Status,
    (SELECT products FROM prepared WHERE products IS NOT NULL GROUP BY products ORDER BY count(*) DESC, products LIMIT 1) AS mode_products
),
final AS (
  SELECT p.record_no,
    CAST(trunc(p.Transaction_ID) AS BIGINT) AS Transaction_ID,
    CAST(trunc(p.Customer_ID) AS BIGINT) AS Customer_ID,
    coalesce(p.Name, m.mode_Name, 'Unknown') AS Name,
    coalesce(p.Email, m.mode_Email, 'Unknown') AS Email,
    p.Phone,
    coalesce(p.Address, m.mode_Address, 'Unknown') AS Address,
    coalesce(p.City, m.mode_City, 'Unknown') AS City,
    coalesce(p.State, m.mode_State, 'Unknown') AS State,
    CAST(CAST(trunc(coalesce(p.Zipcode, s.m_Zipcode)) AS BIGINT) AS VARCHAR) AS Zipcode,
    coalesce(p.Country, m.mode_Country, 'Unknown') AS Country,
    least(greatest(coalesce(p.Age, s.m_Age), 18), 100) AS Age,
    coalesce(p.Gender, m.mode_Gender, 'Unknown') AS Gender,
    coalesce(p.Income, m.mode_Income, 'Unknown') AS Income,
    coalesce(p.Customer_Segment, m.mode_Customer_Segment, 'Unknown') AS Customer_Segment,
    CAST(coalesce(p.Date_Key, s.m_date) AS TIMESTAMP) AS Date,
    p.Year,
    coalesce(p.Month, m.mode_Month, 'Unknown') AS Month,
    coalesce(p.Time, m.mode_Time, 'Unknown') AS Time,
    coalesce(p.Total_Purchases, s.m_Total_Purchases) AS Total_Purchases,
    greatest(coalesce(p.Amount, s.m_Amount), 0) AS Amount,
    greatest(coalesce(p.Total_Amount, s.m_Total_Amount), 0) AS Total_Amount,
    coalesce(p.Product_Category, m.mode_Product_Category, 'Unknown') AS Product_Category,
    coalesce(p.Product_Brand, m.mode_Product_Brand, 'Unknown') AS Product_Brand,
    coalesce(p.Product_Type, m.mode_Product_Type, 'Unknown') AS Product_Type,
    coalesce(p.Feedback, m.mode_Feedback, 'Unknown') AS Feedback,
    coalesce(p.Shipping_Method, m.mode_Shipping_Method, 'Unknown') AS Shipping_Method,
    coalesce(p.Payment_Method, m.mode_Payment_Method, 'Unknown') AS Payment_Method,
    coalesce(p.Order_Status, m.mode_Order_Status, 'Unknown') AS Order_Status,
    CAST(trunc(coalesce(p.Ratings, s.m_Ratings)) AS BIGINT) AS Ratings,
    coalesce(p.products, m.mode_products, 'Unknown') AS products,
    CAST(coalesce(p.Date_Key, s.m_date) AS TIMESTAMP) AS Date_Key
  FROM prepared p, stats s, modes m
),
geo_first AS (
  SELECT City, State, Country, Zipcode, min(record_no) AS first FROM final GROUP BY ALL
),
dim_geography AS (
  SELECT CAST(row_number() OVER (ORDER BY first) AS BIGINT) AS location_id, City, State, Country, Zipcode
  FROM geo_first
),
log_first AS (
  SELECT Shipping_Method, Payment_Method, Order_Status, Feedback, min(record_no) AS first FROM final GROUP BY ALL
),
dim_logistics AS (
  SELECT CAST(row_number() OVER (ORDER BY first) AS BIGINT) AS logistics_id, Shipping_Method AS shipping_method,
         Payment_Method AS payment_method, Order_Status AS order_status, Feedback AS feedback_sentiment
  FROM log_first
),
prod_first AS (
  SELECT Product_Category, Product_Brand, Product_Type, min(record_no) AS first,
         avg(CASE WHEN Total_Purchases > 0 THEN Total_Amount / Total_Purchases ELSE Total_Amount END) AS avg_unit_price,
         sum(Total_Purchases) AS total_units_sold, avg(Ratings) AS avg_rating, sum(Total_Amount) AS total_revenue
  FROM final GROUP BY ALL
),
prod_keyed AS (
  SELECT *, CAST(row_number() OVER (ORDER BY first) AS BIGINT) AS product_id FROM prod_first
),
prod_ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY Product_Category ORDER BY total_revenue DESC) AS BIGINT) AS rr,
         row_number() OVER (ORDER BY avg_unit_price, product_id) AS pr, count(*) OVER () AS n
  FROM prod_keyed
),
dim_products AS (
  SELECT product_id, Product_Category AS product_category, Product_Brand AS product_brand,
         Product_Type AS product_type, avg_unit_price, total_units_sold, avg_rating, total_revenue,
         CASE WHEN avg_rating >= 4.5 THEN 'Excellent' WHEN avg_rating >= 4 THEN 'Good'
              WHEN avg_rating >= 3 THEN 'Average' ELSE 'Poor' END AS rating_tier,
         rr AS revenue_rank_in_category,
         CASE WHEN n <= 1 OR pr <= 1 THEN 'Budget'
              WHEN 4 * (pr - 1) <= 1 * (n - 1) THEN 'Budget'
              WHEN 4 * (pr - 1) <= 2 * (n - 1) THEN 'Mid-Range'
              WHEN 4 * (pr - 1) <= 3 * (n - 1) THEN 'Premium' ELSE 'Luxury' END AS price_tier
  FROM prod_ranked
),
cust_agg AS (
  SELECT Customer_ID,
         arg_min({'Name': Name, 'Email': Email, 'Age': Age, 'Gender': Gender, 'Income': Income,
                  'Customer_Segment': Customer_Segment}, record_no) AS a,
         sum(Total_Amount) AS lifetime_revenue, count(*) AS lifetime_transactions,
         min(Date_Key) AS first_purchase_date, max(Date_Key) AS last_purchase_date
  FROM final GROUP BY Customer_ID
),
dim_customers AS (
  SELECT Customer_ID AS customer_id, a.Name AS customer_name, a.Email AS email, a.Age AS age,
         a.Gender AS customer_gender, a.Income AS customer_income_level,
         a.Customer_Segment AS customer_segment, lifetime_revenue,
         CAST(lifetime_transactions AS BIGINT) AS lifetime_transactions,
         first_purchase_date, last_purchase_date,
         CASE WHEN lifetime_transactions > 0 THEN lifetime_revenue / lifetime_transactions ELSE 0 END AS avg_order_value,
         CASE WHEN lifetime_revenue >= 5000 THEN 'Platinum' WHEN lifetime_revenue >= 2000 THEN 'Gold'
              WHEN lifetime_revenue >= 500 THEN 'Silver' ELSE 'Bronze' END AS value_segment,
         CASE WHEN a.Age > -1 AND a.Age <= 24 THEN '<25' WHEN a.Age > 24 AND a.Age <= 34 THEN '25-34'
              WHEN a.Age > 34 AND a.Age <= 49 THEN '35-49' WHEN a.Age > 49 AND a.Age <= 64 THEN '50-64'
              WHEN a.Age > 64 AND a.Age <= 100 THEN '65+' END AS age_group
  FROM cust_agg
),
fact_transactions AS (
  SELECT f.Transaction_ID AS transaction_id, f.Date_Key AS transaction_date, f.Customer_ID AS customer_id,
         p.product_id, g.location_id, l.logistics_id, f.Total_Purchases AS quantity,
         CASE WHEN f.Total_Purchases > 0 THEN f.Total_Amount / f.Total_Purchases ELSE f.Total_Amount END AS unit_price,
         f.Total_Amount AS total_amount, f.Ratings AS rating,
         CASE WHEN f.Ratings >= 4 THEN 'Promoter' WHEN f.Ratings <= 2 THEN 'Detractor' ELSE 'Passive' END AS nps_category,
         CASE WHEN f.Total_Purchases = 1 THEN 'Single Item' WHEN f.Total_Purchases <= 3 THEN 'Small Cart'
              WHEN f.Total_Purchases <= 10 THEN 'Medium Cart' ELSE 'Large Cart' END AS order_size_bucket,
         CAST(f.Order_Status = 'Delivered' AS BIGINT) AS is_delivered,
         CAST(f.Order_Status = 'Cancelled' AS BIGINT) AS is_cancelled,
         CAST(f.Shipping_Method = 'Same-Day' AS BIGINT) AS is_same_day_shipping,
         dayname(f.Date_Key) AS day_of_week, CAST(quarter(f.Date_Key) AS INTEGER) AS quarter
  FROM final f
  JOIN dim_geography g ON f.City = g.City AND f.State = g.State AND f.Country = g.Country AND f.Zipcode = g.Zipcode
  JOIN dim_logistics l ON f.Shipping_Method = l.shipping_method AND f.Payment_Method = l.payment_method
       AND f.Order_Status = l.order_status AND f.Feedback = l.feedback_sentiment
  JOIN dim_products p ON f.Product_Category = p.product_category AND f.Product_Brand = p.product_brand
       AND f.Product_Type = p.product_type
)
SELECT avg(avg_rating) AS p_rating FROM dim_products
