{{days_of(order_facts, order_date)}}
