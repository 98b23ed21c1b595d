('^[' || {{shared/white_space}} || ']+|[' || {{shared/white_space}} || ']+$')
