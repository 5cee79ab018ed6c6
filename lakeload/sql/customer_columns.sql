-- The names of the customer columns, in order.
['customer_id', 'customer_name', 'email', 'phone', 'address', 'city', 'state', 'zip_code',
 'country', 'registration_date', 'is_active', 'amount']
