-- Feed events that are not redeliveries of an earlier event (DuckDB dialect).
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
kept AS (SELECT min(feed_seq) AS feed_seq, arg_min(arrived_at, feed_seq) AS arrived_at, Transaction_ID, Customer_ID, Name, Email, Phone, Address, City, State, Zipcode, Country, Age, Gender, Income, Customer_Segment, Date, Year, Month, Time, Total_Purchases, Amount, Total_Amount, Product_Category, Product_Brand, Product_Type, Feedback, Shipping_Method, Payment_Method, Order_Status, Ratings, products FROM feed GROUP BY ALL)
SELECT feed_seq, arrived_at, Transaction_ID, Customer_ID, Name, Email, Phone, Address, City, State, Zipcode, Country, Age, Gender, Income, Customer_Segment, Date, Year, Month, Time, Total_Purchases, Amount, Total_Amount, Product_Category, Product_Brand, Product_Type, Feedback, Shipping_Method, Payment_Method, Order_Status, Ratings, products FROM kept
