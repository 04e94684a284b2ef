from tablemill.cli import main

main()
