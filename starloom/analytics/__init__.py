"""Business reports on revenue, products, customers, sellers and geography."""
