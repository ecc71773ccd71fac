"""Customer service operators: customer histories, return policies and decisions, faults, ticket threads, SQL tools."""
