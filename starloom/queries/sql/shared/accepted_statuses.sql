SELECT unnest(['delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created'])
