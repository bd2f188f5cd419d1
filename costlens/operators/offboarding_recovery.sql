WITH gaps AS (
  SELECT a.asset_id, a.asset_tag, a.category, a.model, a.current_book_value, e.employee_id,
         e.first_name || ' ' || e.last_name AS employee_name, e.email, c.department_name, c.budget_owner,
         a.cost_center_id
  FROM hardware_assets a
  JOIN employees e ON a.assigned_to_employee = e.employee_id
  JOIN cost_centers c ON a.cost_center_id = c.cost_center_id
  WHERE a.is_active = 1 AND e.is_active = 0)
SELECT employee_id, employee_name, email, count(*) AS asset_count,
       CAST(sum(current_book_value) AS DECIMAL(38,2)) AS recoverable_value
FROM gaps GROUP BY employee_id, employee_name, email
