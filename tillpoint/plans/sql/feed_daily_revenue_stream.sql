-- Daily feed revenue by first event, late transactions apart (DuckDB dialect).
WITH feed AS (
  SELECT feed_seq, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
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
  FROM retail_feed
),
firsts AS (SELECT arrived_at, Total_Amount,
                  CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END AS day
           FROM feed WHERE Transaction_ID IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY trunc(Transaction_ID) ORDER BY arrived_at, feed_seq) = 1)
SELECT day, sum(CASE WHEN arrived_at < day + INTERVAL 3 DAY THEN Total_Amount END) AS revenue,
       count(*) FILTER (WHERE arrived_at < day + INTERVAL 3 DAY) AS transactions,
       count(*) FILTER (WHERE arrived_at >= day + INTERVAL 3 DAY) AS late_transactions
FROM firsts WHERE day IS NOT NULL GROUP BY day
